"""Store a partition's blocks on the executor's local disk so later tasks can read them directly.

Using Spark's cache would send the blocks from the JVM to Python over a socket on every pass.
"""

import mmap
import os
import pickle
import random
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence

from formcast.models.blocks import Block

BlockTransform = Callable[[Block], Block]
_PARTS = ("features", "draws", "models")
# Byte alignment of array buffers within a file.
_ALIGNMENT = 64


def changed_by(changes: Sequence[BlockTransform], block: Block) -> Block:
    """Apply the transforms in ``changes`` to the block in order."""
    for transform in changes:
        block = transform(block)
    return block


class BlockFiles:
    """Blocks that a task writes under Spark's local directories, cleaned up on executor exit.

    The version number of the blocks is the number of transforms applied to them.
    """

    def __init__(self, blocks: Iterable[Block]):
        root = random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(","))
        self._folder = os.path.abspath(
            tempfile.mkdtemp(prefix="formcast-fit-", dir=root or None)
        )
        self._count = 0
        os.mkdir(self._version(0))
        for block in blocks:
            for path, part in zip(_part_paths(self._version(0), self._count), block):
                _write_part(part, path)
            self._count += 1

    def read(
        self, version: int, changes: Sequence[BlockTransform] = ()
    ) -> Iterator[Block]:
        """Yield the blocks of ``version`` with ``changes`` applied.

        Once all blocks are consumed, the new version is committed atomically and the old one is
        deleted. A retried task sees a complete version, so no transform is applied twice.
        Raises ``OSError`` if any block is inaccessible.
        """
        old_dir = self._version(version)
        new_dir = self._version(version + len(changes))
        if not changes or os.path.exists(new_dir):
            for block_id in range(self._count):
                yield tuple(map(_load_part, _part_paths(new_dir, block_id)))
            return
        staging_dir = tempfile.mkdtemp(dir=self._folder)
        for block_id, block in enumerate(self.read(version)):
            transformed = changed_by(changes, block)
            sources = _part_paths(old_dir, block_id)
            targets = _part_paths(staging_dir, block_id)
            for old_part, new_part, source, target in zip(
                block, transformed, sources, targets
            ):
                if new_part is old_part:
                    os.link(source, target)
                else:
                    _write_part(new_part, target)
            yield transformed
        os.rename(staging_dir, new_dir)
        shutil.rmtree(old_dir)

    def remove(self) -> None:
        """Delete the block directory if it exists on this host."""
        shutil.rmtree(self._folder, ignore_errors=True)

    def _version(self, version: int) -> str:
        return os.path.join(self._folder, f"{version:d}")


def _part_paths(directory: str, block_id: int) -> list[str]:
    return [os.path.join(directory, f"{block_id}-{part}") for part in _PARTS]


def _write_part(part: object, path: str) -> None:
    buffers = []
    metadata = pickle.dumps(
        part, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
    )
    with open(path, "xb") as file:
        pickle.dump((metadata, [buffer.raw().nbytes for buffer in buffers]), file)
        for buffer in buffers:
            file.write(bytes(-file.tell() % _ALIGNMENT))
            file.write(buffer.raw())


def _load_part(path: str) -> object:
    """Load a block part, memory-mapping its arrays read-only to avoid a copy on each pass."""
    with open(path, "rb") as file:
        (metadata, sizes), end = pickle.load(file), file.tell()
        content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    buffers = []
    for size in sizes:
        start = end + -end % _ALIGNMENT
        end = start + size
        buffers.append(content[start:end])
    return pickle.loads(metadata, buffers=buffers)
