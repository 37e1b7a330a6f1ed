"""Operations for preparing text corpora: classifiers, extraction, tokenizers, search and de-duplication.

Every module here works on DataFrames of documents, pages or vectors. Nothing else in the library
imports this subpackage.
"""
