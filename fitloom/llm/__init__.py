"""Preparing text corpora for language-model training.

Each module holds one operator and the job that applies it to the delivered
tables: toxicity and quality classifiers, legacy archive conversion, exact
vector search, benchmark decontamination, near-duplicate, repeated-passage
and boilerplate-line removal, sequence packing and URL filtering.
"""
