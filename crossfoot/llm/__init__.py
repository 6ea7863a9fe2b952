"""Text preprocessing for language models: cleaning, deduplication, decontamination, archiving and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. A null id is treated
  as a regular id and sorts last.
- A document is identified by its id and text together. Rows that duplicate both count as one document in every
  statistic, and each receives that document's result. Rows that share only an id are distinct documents.
- Texts are never truncated. A task needs enough memory for a bounded batch of texts, or for the longest text.
- Other columns never affect the result. An input column with the same name as an output column is overwritten.
- Empty input produces empty output.

No other part of the library imports this package.
"""
