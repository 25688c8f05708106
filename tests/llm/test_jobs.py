"""Expected schemas of the corpus jobs, and a test that the CLI lists each job."""

import pyarrow as pa
import pytest

from formcast.catalog import discover_jobs
from formcast.cli import build_parser
from formcast.llm import jobs
from tests.llm.corpus import DOCUMENTS_SCHEMA

JOBS = discover_jobs(jobs)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
EXPECTED_COLUMNS = {
    "quality_verdicts": """doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint
        n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean severity:double
        tolerance:double""",
    "language_model_scores": """doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint
        train_tokens:bigint base_score:double score:double""",
    "page_texts": "page_id:bigint url:string text:string n_chars:bigint",
    "pseudonymised_documents": """doc_id:bigint text:string n_replaced:bigint
        spans:array<struct<kind:string,start:int,end:int>>""",
    "archived_pages": """page_id:bigint payload_bytes:bigint payload_digest:string
        record_type:string refers_to:bigint""",
    "curriculum_shares": """doc_id:bigint size:bigint source_size:bigint target:double taken:bigint
        source:string positions:array<double>""",
    "document_token_counts": "doc_id:bigint n_bytes:bigint n_tokens:bigint over_limit:boolean",
    "benchmark_contamination": """doc_id:bigint contaminated:boolean containment:double
        item_ids:array<bigint>""",
    "document_shards": """doc_id:bigint size:bigint text_crc32:bigint law:string shard:int
        slot:bigint grown_shard:int""",
    "near_duplicate_groups": "doc_id:bigint n_shingles:bigint component_id:bigint kept:boolean",
}


def test_cli_help_lists_every_job():
    help_text = build_parser(JOBS).format_help()
    assert all(name in help_text for name in EXPECTED_COLUMNS)
