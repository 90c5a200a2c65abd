"""Preparing text corpora for training language models: archives, filtering,
de-duplication, tokenising, packing and scoring, each as Spark jobs.

Every operator takes and returns DataFrames. Spark partitions and shuffles the
work; inside a task, texts are handled as whole Arrow batches with numpy.
"""
