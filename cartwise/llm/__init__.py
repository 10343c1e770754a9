"""Operators that prepare text corpora for language-model training.

Each module holds one operator over tables such as ``documents(doc_id,
text, lang, source, ...)``.  The work is partitioned and shuffled by Spark;
inside a task, NumPy runs over the words of a block of documents.
"""
