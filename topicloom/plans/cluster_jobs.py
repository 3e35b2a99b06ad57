"""Jobs of the clustering flow: the working set, document vectors, seeds,
assignment and the representative-member clustering rounds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import tokens
from topicloom.operators import vectors as vec
from topicloom.operators.assign import assign_centres, valid_vectors
from topicloom.operators import terms
from topicloom.operators.clustering import (
    DEFAULT_ROUNDS,
    cluster_quality as quality_of,
    top_terms,
    cluster,
    fetch_vectors,
    group_means,
    id_in,
    membership,
    representatives,
)
from topicloom.operators.pairs import pairwise_distances
from topicloom.operators.seeding import (
    DEFAULT_DRAWS,
    DEFAULT_SEED,
    draw_distinct,
    draw_with_replacement,
)
from topicloom.operators.selection import DEFAULT_SAMPLE_SIZE, renumber_earliest, with_sample_type
from topicloom.plans.vector_jobs import learn_word_vectors
from topicloom.operators.summaries import summarise
from topicloom.plans.workspace import (
    MODEL_DIM,
    articles,
    fingerprint,
    folder,
    lexicon,
    stored_model,
    table_path,
)
from topicloom.session import work_root
from topicloom.sources.tables import current_version, load_sample, replace_table, store_sample

log = logging.getLogger(__name__)

EMBEDDING_DIM = 64


# ---------------------------------------------------------------- working set


def build_sample(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE, target: str | None = None
) -> DataFrame:
    """Build and store the working set; returns the stored ``sample_page`` rows.

    The ``n`` earliest articles by date (ties: smaller id) are numbered
    1..N, keep their crawl id as ``source_id`` and get ``type`` 0. The whole
    ``sample_page`` table is replaced.
    """
    sample = with_sample_type(renumber_earliest(articles(spark, tables_dir), n))
    table = target or sample_table(spark, tables_dir)
    store_sample(sample, table)
    return load_sample(spark, table)


def sample_table(spark: SparkSession, tables_dir: str) -> str:
    return folder(spark, tables_dir, "tables", "sample_page")


def sample_table_roundtrip(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Replace the ``sample_page`` table and read it back by column name."""
    return build_sample(spark, tables_dir, n).select("id", "url", "date", "title", "body", "type")


def vectors_of(pages: DataFrame, lex: DataFrame, model: DataFrame, dim: int) -> DataFrame:
    """``(id, vector)`` document vectors of ``(id, body)`` pages."""
    words = tokens.doc_words(pages, lex, co_partition=True)
    return vec.doc_vectors(words, model, dim)


def working_set_vectors(
    spark: SparkSession,
    tables_dir: str,
    n: int = DEFAULT_SAMPLE_SIZE,
    model: DataFrame | None = None,
    dim: int = MODEL_DIM,
) -> tuple[DataFrame, DataFrame]:
    """Store the working set, then return ``(sample, docs)``.

    ``docs`` are the working set's document vectors under the new ids, read
    from the stored table and checkpointed to the shared folder so every
    later round reuses them.
    """
    work_root(spark)
    sample = build_sample(spark, tables_dir, n)
    words_model = model if model is not None else stored_model(spark, tables_dir, dim)
    docs = vectors_of(sample.select("id", "body"), lexicon(spark, tables_dir), words_model, dim)
    return sample, docs.checkpoint(eager=True)


def corpus_vectors(spark: SparkSession, tables_dir: str, dim: int = MODEL_DIM) -> DataFrame:
    """Checkpointed ``(id, vector)`` of every article, under crawl ids."""
    work_root(spark)
    docs = vectors_of(
        articles(spark, tables_dir).select("id", "body"),
        lexicon(spark, tables_dir),
        stored_model(spark, tables_dir, dim),
        dim,
    )
    return docs.checkpoint(eager=True)


def article_summaries(spark: SparkSession, tables_dir: str, k: int = 3, dim: int = MODEL_DIM) -> DataFrame:
    """``(id, rank, sentence_no, line)``: the ``k`` sentences nearest to each article's vector."""
    pages, docs = articles(spark, tables_dir).select("id", "body"), corpus_vectors(spark, tables_dir, dim)
    return summarise(pages, docs, lexicon(spark, tables_dir), stored_model(spark, tables_dir, dim), dim, k)


def embedding_vectors(spark: SparkSession, tables_dir: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``(id, vector)`` from the embeddings table; invalid rows are left out."""
    raw = spark.read.parquet(table_path(tables_dir, "embeddings")).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return valid_vectors(raw, dim)


def stage_counts(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """One row: articles read, working-set rows and vectorised working-set rows."""
    sample, docs = working_set_vectors(spark, tables_dir, n)
    stages = (
        articles(spark, tables_dir).select(F.lit("articles").alias("stage"))
        .unionByName(sample.select(F.lit("sample_articles").alias("stage")))
        .unionByName(docs.select(F.lit("vectorised_articles").alias("stage")))
    )
    return stages.agg(
        *[
            F.count(F.when(F.col("stage") == name, 1)).cast("bigint").alias(name)
            for name in ("articles", "sample_articles", "vectorised_articles")
        ]
    )


# --------------------------------------------------------------------- seeds


def seed_ids(docs: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED, distinct: bool = False) -> list[int]:
    """The first centre set: ids of the seeded draws (at most ``draws``)."""
    picks = draw_distinct(docs, draws, seed) if distinct else draw_with_replacement(docs, draws, seed)
    return sorted({int(r["id"]) for r in picks.select("id").collect()})


def seed_centers(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(draw, id)``: seeded draws with replacement from the working set."""
    _, docs = working_set_vectors(spark, tables_dir)
    return draw_with_replacement(docs, draws, seed)


def seed_centers_distinct(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(rank, id)``: up to ``draws`` distinct seeded working-set documents."""
    _, docs = working_set_vectors(spark, tables_dir)
    return draw_distinct(docs, draws, seed)


# ---------------------------------------------------------------- assignment


def fetch_vectors_from_rows(rows, dim: int):
    """NumPy ids and vectors of collected ``(id, vector)`` rows, by ascending id."""
    import numpy as np

    rows = sorted(rows, key=lambda r: r["id"])
    ids = np.array([r["id"] for r in rows], dtype=np.int64)
    return ids, np.array([r["vector"] for r in rows], dtype=np.float64).reshape(len(rows), dim)


def _assign_to_seeds(docs: DataFrame, dim: int, draws: int, seed: int, exact: bool = True) -> DataFrame:
    ids = seed_ids(docs, draws, seed)
    c_ids, c_vecs = fetch_vectors(docs, ids, dim)
    return assign_centres(docs, c_ids, c_vecs, dim, exact=exact, keep_vector=False)


def nearest_center(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(id, center, distance)``: every article's nearest seed over the corpus."""
    docs = corpus_vectors(spark, tables_dir)
    return _assign_to_seeds(docs, MODEL_DIM, draws, seed)


def approx_nearest_center(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """As ``nearest_center`` but picking from the matrix-product distances alone.

    The chosen centre is within float error of the nearest (far inside a 1%
    slack); the reported distance is exact.
    """
    docs = corpus_vectors(spark, tables_dir)
    return _assign_to_seeds(docs, MODEL_DIM, draws, seed, exact=False)


def _first_round(spark: SparkSession, tables_dir: str, draws: int, seed: int):
    _, docs = working_set_vectors(spark, tables_dir)
    ids = seed_ids(docs, draws, seed)
    c_ids, c_vecs = fetch_vectors(docs, ids, MODEL_DIM)
    labelled = assign_centres(docs, c_ids, c_vecs, MODEL_DIM)
    return docs, labelled


def cluster_means(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(center, members, vector)`` of the groups after the first assignment."""
    _, labelled = _first_round(spark, tables_dir, draws, seed)
    return group_means(labelled, MODEL_DIM).select("center", "members", "vector")


def cluster_representatives(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(center, representative, distance)``: each first-round group's member nearest its mean."""
    _, labelled = _first_round(spark, tables_dir, draws, seed)
    labelled = labelled.checkpoint(eager=True)
    return representatives(labelled, MODEL_DIM).select("center", "representative", "distance")


def cluster_step(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(id, center)`` after one update of the first-round centres (round 2)."""
    docs, labelled = _first_round(spark, tables_dir, draws, seed)
    labelled = labelled.checkpoint(eager=True)
    reps = representatives(labelled, MODEL_DIM).select(F.col("representative").alias("id"), "vector").distinct().collect()
    c_ids, c_vecs = fetch_vectors_from_rows(reps, MODEL_DIM)
    return assign_centres(docs, c_ids, c_vecs, MODEL_DIM, keep_vector=False).select("id", "center")


# ---------------------------------------------------------------- clustering


def _report(spark: SparkSession, tables_dir: str, labels: DataFrame, name: str) -> None:
    """Store each final centre with its member ids and log a summary."""
    target = folder(spark, tables_dir, "reports", name)
    replace_table(membership(labels), target)
    summary = spark.read.parquet(current_version(spark, target)).agg(
        F.count(F.lit(1)).alias("clusters"), F.max("size").alias("largest")
    ).first()
    log.info("%s: %s clusters, largest has %s members (report: %s)",
             name, summary["clusters"], summary["largest"], target)


def cluster_working_set(
    spark: SparkSession,
    tables_dir: str,
    draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    rounds: int = DEFAULT_ROUNDS,
    update: str = "nearest",
    distinct_seeds: bool = False,
    keep_rounds: bool = False,
    n: int = DEFAULT_SAMPLE_SIZE,
    model: DataFrame | None = None,
    report: str | None = "cluster_membership",
):
    """Cluster the stored working set; returns the :class:`ClusterRun`."""
    sample, docs = working_set_vectors(spark, tables_dir, n, model=model)
    log.info("working set: %d documents, %d with a vector", sample.count(), docs.count())
    run = cluster(
        docs,
        seed_ids(docs, draws, seed, distinct=distinct_seeds),
        MODEL_DIM,
        rounds=rounds,
        update=update,
        keep_rounds=keep_rounds,
        checkpoint_docs=False,
    )
    if report:
        _report(spark, tables_dir, run.labels, report)
    return run, docs


def cluster_documents(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(id, center)``: working-set labels after the seeded draws and 12 rounds."""
    run, _ = cluster_working_set(spark, tables_dir, **params)
    return run.labels


def cluster_documents_literal(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """As ``cluster_documents`` with the literal last-non-zero centre update."""
    run, _ = cluster_working_set(spark, tables_dir, update="last_nonzero", report=None, **params)
    return run.labels


def cluster_distinct_seeds(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """As ``cluster_documents`` but seeded with distinct documents."""
    run, _ = cluster_working_set(spark, tables_dir, distinct_seeds=True, report=None, **params)
    return run.labels


def cluster_rounds(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(round, id, center)``: the working-set labels after every round."""
    run, _ = cluster_working_set(spark, tables_dir, keep_rounds=True, report=None, **params)
    out = run.round_labels[0]
    for frame in run.round_labels[1:]:
        out = out.unionByName(frame)
    return out.select(F.col("round").cast("int").alias("round"), "id", "center")


def cluster_membership(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(center, members, size)`` of every final working-set cluster."""
    run, _ = cluster_working_set(spark, tables_dir, report=None, **params)
    return membership(run.labels)


def assign_all_articles(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(id, center, distance)``: every article against the final working-set centres."""
    centres = final_centres(spark, tables_dir, **params).collect()
    c_ids, c_vecs = fetch_vectors_from_rows(centres, MODEL_DIM)
    corpus = corpus_vectors(spark, tables_dir)
    return assign_centres(corpus, c_ids, c_vecs, MODEL_DIM, keep_vector=False)


def cluster_all_articles(
    spark: SparkSession,
    tables_dir: str,
    draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    rounds: int = DEFAULT_ROUNDS,
    state_dir: str | None = None,
) -> DataFrame:
    """``(id, center)``: cluster every vectorised article, resumably.

    Each finished round's centres are stored in ``state_dir`` (by default a
    folder keyed by the articles, the lexicon and the word model), so a stopped
    run resumes from its last finished round, however the data is partitioned.
    """
    docs = corpus_vectors(spark, tables_dir)
    if not state_dir:
        inputs = fingerprint(
            articles(spark, tables_dir).select("id", "body"), lexicon(spark, tables_dir), stored_model(spark, tables_dir).select("word", "vector")
        )
        state_dir = folder(spark, tables_dir, "state", f"cluster-all-{inputs}-d{draws}-s{seed}-r{rounds}")
    run = cluster(docs, seed_ids(docs, draws, seed), MODEL_DIM, rounds=rounds,
                  state_dir=state_dir, checkpoint_docs=False)
    return run.labels


def _cluster_embeddings(spark: SparkSession, tables_dir: str, update: str, draws: int, seed: int, rounds: int) -> DataFrame:
    work_root(spark)
    docs = embedding_vectors(spark, tables_dir).checkpoint(eager=True)
    run = cluster(docs, seed_ids(docs, draws, seed), EMBEDDING_DIM, rounds=rounds,
                  update=update, checkpoint_docs=False)
    return run.labels.select(F.col("id").alias("vec_id"), "center")


def cluster_vectors(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS,
                    seed: int = DEFAULT_SEED, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """``(vec_id, center)``: cluster the embeddings table (nearest-to-mean update)."""
    return _cluster_embeddings(spark, tables_dir, "nearest", draws, seed, rounds)


def cluster_literal_update(spark: SparkSession, tables_dir: str, draws: int = DEFAULT_DRAWS,
                           seed: int = DEFAULT_SEED, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """``(vec_id, center)``: cluster the embeddings with the last-non-zero update."""
    return _cluster_embeddings(spark, tables_dir, "last_nonzero", draws, seed, rounds)


def euclidean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_a, id_b, distance)`` for every pair of working-set documents."""
    _, docs = working_set_vectors(spark, tables_dir)
    return pairwise_distances(docs, MODEL_DIM)


def train_and_cluster(spark: SparkSession, tables_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Learn (and store) word vectors, then cluster the working set with them."""
    model = learn_word_vectors(spark, tables_dir, model_dir=model_dir)
    run, _ = cluster_working_set(spark, tables_dir, model=model, report=None, **params)
    return run.labels


def final_centres(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(id, vector)`` of the final working-set centres (working-set ids)."""
    run, docs = cluster_working_set(spark, tables_dir, report=None, **params)
    ids = sorted({int(r["center"]) for r in run.labels.select("center").distinct().collect()})
    return docs.where(id_in([i for i in ids if i >= 0])).select("id", "vector")


def cluster_top_terms(spark: SparkSession, tables_dir: str, k: int = 10, **params) -> DataFrame:
    """``(center, rank, word, weight)``: the words naming each final cluster.

    ``weight`` is the word's term frequency summed over the cluster's members.
    """
    run, _ = cluster_working_set(spark, tables_dir, report=None, **params)
    sample = load_sample(spark, sample_table(spark, tables_dir)).select("id", "body")
    tf = terms.term_frequency(tokens.doc_words(sample, lexicon(spark, tables_dir), co_partition=True))
    return top_terms(run.labels, tf, k)


def cluster_quality(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """``(center, size, mean_distance, max_distance)`` of every final cluster."""
    run, _ = cluster_working_set(spark, tables_dir, report=None, **params)
    return quality_of(run.distances)
