"""Preparation of language-model training data: documents and web pages at corpus scale.

Each module holds one operator on DataFrames and a job ``(spark, source_dir)`` that applies
it to a whole source table.

  fingerprint    order-independent paragraph fingerprints of texts and their edits
  mixing         sampling documents so that sources meet target weights
  url_filter     allow and block decisions on URLs: rules, then boosted trees
  html_text      main text of web pages
  contamination  benchmark passages inside documents
  language       language of a text as a mixture of learned languages
  backoff        stupid-backoff language-model scores
  repeats        removal of word sequences that occur more than once in the corpus
  credentials    secrets in documents and how many owners share them
  near_copies    classes of near-identical documents and their links
  collocations   phrases whose words occur together more often than apart
  manifest       one digest for a whole dataset, with a proof for every row
  toxicity       toxicity scores of texts, also of deliberately misspelt ones
"""
