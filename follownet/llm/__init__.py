"""Operations on text corpora and embeddings for preparing training data.

Each module holds one operation with its own parameters, which takes and
returns DataFrames, and at its end the report over the ``documents`` or
``embeddings`` table of a folder that applies it.

Conventions shared by every operation on documents:

* a null text is read as an empty one;
* a column of the input that has the name of an added column is replaced,
  every other column passes through untouched;
* an empty table gives an empty result of the same schema.
"""
