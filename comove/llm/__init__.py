"""Operators that prepare text corpora for training language models.

They share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- A word is a run of characters other than ASCII whitespace.
- When ids are used as a tiebreaker, the smallest id takes precedence and nulls sort last.
- An operator that adds columns returns every input row, including duplicates. Input columns pass
  through regardless of name, unless a result column with the same name replaces them.
"""
