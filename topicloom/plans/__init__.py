"""End-to-end jobs over a folder of tables.

A tables folder holds ``articles.parquet`` (the crawled page table),
``lexicon.parquet`` (surface, lemma, pos) and ``word_vectors.parquet`` (the
stored word model); the embedding jobs read ``embeddings.parquet``. Every job
is a function ``job(spark, tables_dir, **params) -> DataFrame``. Jobs that
store tables, models, checkpoints or resumable state put them below the
shared folder named by ``spark.checkpoint.dir``.
"""
