"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, tokens.

Each module holds one operator on a table of documents; ``queries`` applies
them to a folder of tables. The operators share these conventions:

* texts are processed whole, a null text counts as empty unless said otherwise;
* extra columns of the input are ignored unless an operator filters documents,
  which then keeps every column;
* an empty table gives an empty result with the same columns.
"""
