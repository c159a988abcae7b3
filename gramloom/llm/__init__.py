"""Operators that prepare a text corpus for training a language model.

All operators handle edge cases as follows, and each documents any additional behaviour:

* Null text is treated as an empty string.
* A document is identified by its ``doc_id`` and text. Exact duplicate rows are one document and get
  the same result; different texts with the same id are two documents that tie in id order.
* A null ``doc_id`` sorts last.
* Operators that add columns pass all other columns through, but overwrite an existing column with
  the same name as an added one.
* Empty input produces an empty result with the usual schema.

Most operators read their input more than once, so it must be deterministic.
"""
