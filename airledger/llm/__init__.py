"""LLM training data preparation: crawl ingestion, filtering, deduplication, mixing and tokenization.

Operators take documents (rows with `doc_id` and `text`) or pages (rows with `page_id`, `url`
and `html`). Unless an operator documents otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Text is processed in full, without truncation.
- Each input row produces one output row, including duplicates. Null IDs are passed through.
- Added columns overwrite existing columns of the same name. Other columns are unchanged.
"""
