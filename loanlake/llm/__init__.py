"""Text corpus preparation for language model training: filter, deduplicate, mix, encode, shard.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

- They return the input rows with result columns added. A result column overwrites an input column
  of the same name; all other columns pass through, regardless of their names.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are processed in full, and results do not depend on partitioning or task retries.

Nothing else in the library imports this subpackage.
"""
