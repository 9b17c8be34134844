"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and some also read
``source`` or ``lang``. All other columns are ignored, regardless of name. Unless an operator documents otherwise,
null text is treated as empty, null ids are passed through, duplicate rows each get their own result, texts are
never truncated, and empty input produces empty output.
"""
