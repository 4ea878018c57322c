"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever
else the rows carry) and leaves the choice of physical plan to Spark.
"""
