"""Operators that turn a web crawl into language model training data.

Each operator takes DataFrames and preserves their columns. Added columns overwrite input columns
with the same name; no other name collisions are possible. Nothing else in formcast depends on this
package.
"""
