"""Named jobs over an input folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the workload's tables as ``<name>.parquet``.
Jobs that write tables or models write them below a fresh folder of the
session's checkpoint folder (see ``newsprism.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.operators import cluster, curate
from newsprism.operators.features import Projection, Scaler, fit_pca, squared_distance
from newsprism.operators.features import l2_normalize as unit_length
from newsprism.operators.features import tfidf as tfidf_long
from newsprism.operators.lemma_rules import guess_lemmas, learn_endings
from newsprism.plans import corpus as C
from newsprism.plans import runs
from newsprism.sources import csv_io, feed, vectors
from newsprism.sources.tables import Tables
from newsprism.workspace import fresh_dir, materialize

LABELS = list(curate.LABELS)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------- feed and articles


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current articles table from every received post; written, then read back."""
    t = _t(spark, root)
    out = fresh_dir(spark, "articles")
    feed.ingest_articles(spark, t.feed_posts, t.feed_pages, out)
    return spark.read.parquet(f"{out}/articles")


def article_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Articles built from posts fetched before a cut, then merged with the later batch in place."""
    t = _t(spark, root)
    posts = t.feed_posts
    cut = F.lit("2024-09-01 00:00:00").cast("timestamp")
    table = fresh_dir(spark, "articles-upsert")
    feed.upsert_articles(spark, table, posts.where(F.col("fetched_at") < cut))
    feed.upsert_articles(spark, table, posts.where(F.col("fetched_at") >= cut))
    return feed.read_articles(spark, table).select(
        "id", "title", "content", "date", "modified", "author", "fetched_at"
    )


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    return feed.flatten_posts(_t(spark, root).feed_posts)


def crawl_page_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feed.crawl_page_audit(t.feed_pages, t.feed_posts)


def crawl_resume_point(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feed.crawl_resume_point(t.crawl_runs, t.feed_pages)


def stale_fetches(spark: SparkSession, root: str) -> DataFrame:
    return feed.stale_fetches(_t(spark, root).feed_posts)


def article_version_history(spark: SparkSession, root: str) -> DataFrame:
    return feed.article_version_history(_t(spark, root).feed_posts)


def news_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Articles written as a headed CSV folder and read back with a declared schema."""
    arts = C.articles(_t(spark, root), C.TEXT).select("id", "title", "content", F.lit("").alias("target"))
    path = fresh_dir(spark, "news-csv")
    csv_io.write_news_csv(arts, path, mode="overwrite")
    return csv_io.read_news_csv(spark, path)


# ---------------------------------------------------------------- labelled set


def gold_clean(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled rows; rejected rows go to a quarantine table with their reason, and the counts beside it."""
    gold = _t(spark, root).gold_labels
    out = fresh_dir(spark, "gold-clean")
    curate.quarantine_gold(gold).write.mode("errorifexists").parquet(f"{out}/quarantine")
    curate.gold_clean_counts(gold).write.mode("errorifexists").parquet(f"{out}/counts")
    return curate.valid_gold(gold).select("gold_id", "title", "content", "target")


def gold_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return curate.gold_conflicts(_t(spark, root).gold_labels)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return curate.class_counts(_t(spark, root).gold_labels)


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    encoded, _ = curate.encode_labels(_t(spark, root).gold_labels)
    return encoded.select("gold_id", "target", "label")


def map_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.map_labels(t.gold_labels, t.themes)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    valid = curate.valid_gold(_t(spark, root).gold_labels)
    return curate.train_test_split(valid).select("gold_id", "split")


# ---------------------------------------------------------------- corpus and labelled set


def exclude_labelled_content(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.exclude_labelled(C.articles(t, C.TEXT), t.gold_labels, "content").select("id", "title", "content")


def exclude_labelled_title(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.exclude_labelled(C.articles(t, C.TEXT), t.gold_labels, "title").select("id", "title", "content")


def keep_labelled(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.keep_labelled(C.articles(t, ("content",)), t.gold_labels)


def align_gold(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.align_gold(C.articles(t, ("content",)), t.gold_labels)


def alignment_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curate.alignment_check(C.articles(t, ("content",)), t.gold_labels)


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    arts = C.articles(_t(spark, root), C.TEXT).select("id", "title", "content")
    return curate.dedup_first(arts, keep=["id", "title"]).select("id", "title", "content", "copies")


def sort_by_content(spark: SparkSession, root: str) -> DataFrame:
    return curate.sort_by_content(C.articles(_t(spark, root), ("content",)))


# ---------------------------------------------------------------- text


def combine_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.combined(_t(spark, root)).select("id", "combined")


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    return C.articles(_t(spark, root), ("content",)).select("id", tx.strip_html("content").alias("text"))


def fold_accents(spark: SparkSession, root: str) -> DataFrame:
    return C.articles(_t(spark, root), ("title",)).select("id", tx.fold_accents("title").alias("folded"))


def display_text(spark: SparkSession, root: str) -> DataFrame:
    df = C.combined(_t(spark, root)).where(F.col("combined").isNotNull())
    return df.select("id", tx.readable_text("combined").alias("readable"), tx.preview_text("combined").alias("preview"))


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    return C.content_tokens(_t(spark, root))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return C.without_stopwords(_t(spark, root)).select("id", "tokens")


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    return C.lemmatized(_t(spark, root)).select("id", "lemmas")


def unknown_word_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """A guessed lemma for every corpus word that the lexicon lacks, and for a tenth of its forms, which the guesses are not learned from.

    The accuracy on these held-out forms is stored beside that of leaving them unchanged.
    """
    t = _t(spark, root)
    held = F.conv(F.substring(F.md5(F.col("form").cast("binary")), 1, 2), 16, 10).cast("int") % 10 == 0
    lexicon = t.lemma_lexicon.withColumn("held_out", held)
    uses = C.without_stopwords(t).select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    forms = lexicon.select(F.col("form").alias("word"), "held_out", "lemma")
    letters = F.col("word").rlike(r"^\p{L}+$")
    rows = uses.join(forms, "word", "full_outer").where(F.coalesce("held_out", letters)).select(
        "word", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce("uses", F.lit(0)).alias("uses"), "lemma")
    rows = materialize(rows)
    guesses = guess_lemmas(rows, learn_endings(lexicon.where(~F.col("held_out"))))
    out = fresh_dir(spark, "unknown-lemmas")
    rows.join(guesses, "word").write.mode("errorifexists").parquet(f"{out}/guesses")
    stored = spark.read.parquet(f"{out}/guesses")
    stored.where("held_out").agg(
        F.count("*").alias("forms"), F.avg((F.col("guess") == F.col("lemma")).cast("int")).alias("guessed"), F.avg((F.col("word") == F.col("lemma")).cast("int")).alias("unchanged"),
    ).write.mode("errorifexists").parquet(f"{out}/accuracy")
    return stored


def preprocess_corpus(spark: SparkSession, root: str) -> DataFrame:
    return C.preprocessed(_t(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Long-form TF-IDF of the normalised corpus; the vocabulary and weights are written as tables.

    The normalised texts come from Python text functions, so they are
    checkpointed once and the document count and both tables read them back.
    """
    weights, vocab = tfidf_long(materialize(C.preprocessed(_t(spark, root))))
    out = fresh_dir(spark, "tfidf")
    vocab.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    weights.write.mode("errorifexists").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


# ---------------------------------------------------------------- tokens and costs


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    return C.token_counts(_t(spark, root)).select("id", "n_tokens")


# ---------------------------------------------------------------- vectors


def parse_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.parse_vectors(_t(spark, root).post_vectors).select("vector_id", "post_id", "model", "vector", "dims")


def vector_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return vectors.vector_quality_report(_t(spark, root).post_vectors)


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    return unit_length(C.current_vectors(_t(spark, root)).select("id", "vector"), "vector", "vector")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    return z.select("id", "z")


def scaler_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit the scaler on the clustering input, save it, reload it and standardise the gold-matched articles."""
    t = _t(spark, root)
    _, scaler = C.standardized(t)
    path = fresh_dir(spark, "scaler")
    scaler.save(spark, path)
    reloaded = Scaler.load(spark, path)
    return reloaded.transform(C.gold_vectors(t).select("id", "vector"), "vector", "z").select("id", "z")


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    proj = fit_pca(z, 2, "z")
    return proj.transform(z, "z").select("id", "pc1", "pc2")


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    ratios = fit_pca(z, 2, "z").ratios
    r1, r2 = (ratios + [None, None])[:2]
    valid = r1 is not None and r2 is not None
    row = (r1, r2, (r1 + r2) if valid else None, (1.0 - (r1 + r2)) if valid else None)
    return spark.createDataFrame([row], "ratio1 DOUBLE, ratio2 DOUBLE, kept DOUBLE, lost DOUBLE")


# ---------------------------------------------------------------- clustering


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    return runs.load_assignment(spark, runs.clustering(spark, root))


def pca_kmeans(spark: SparkSession, root: str) -> DataFrame:
    run = runs.clustering(spark, root, in_plane=True)
    t = _t(spark, root)
    z, _ = C.standardized(t)
    coords = Projection.load(spark, run.projection_path).transform(z.select("id", "z"), "z").select("id", "pc1", "pc2")
    return coords.join(runs.load_assignment(spark, run), "id").select("id", "pc1", "pc2", "cluster")


def lloyd_kmeans(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    assigned, _ = cluster.lloyd_kmeans(z.select("id", "z"), k=4, seed=42, max_rounds=300, tol=1e-4)
    return assigned


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """Gold-matched articles assigned to the saved centres after the saved scaler."""
    run = runs.clustering(spark, root)
    rows = C.gold_vectors(_t(spark, root)).select("id", "vector")
    return runs.assign_with_saved(spark, run, rows).select("id", "cluster", "distance")


def cluster_centres(spark: SparkSession, root: str) -> DataFrame:
    return cluster.plane_centres(pca_kmeans(spark, root))


def silhouette_sampled(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    assigned = kmeans_fit(spark, root).join(z.select("id", "z"), "id")
    return cluster.silhouette(cluster.hash_sample(assigned, 2000, seed=0))


def silhouette_full(spark: SparkSession, root: str) -> DataFrame:
    z, _ = C.standardized(_t(spark, root))
    return cluster.silhouette(kmeans_fit(spark, root).join(z.select("id", "z"), "id"))


def cluster_sample(spark: SparkSession, root: str) -> DataFrame:
    return cluster.cluster_sample(kmeans_fit(spark, root))


def cluster_prompts(spark: SparkSession, root: str) -> DataFrame:
    picks = cluster.cluster_sample(kmeans_fit(spark, root))
    return cluster.cluster_prompts(picks, C.readable(_t(spark, root)), cluster.PROMPT_THEMES)


def name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each saved cluster's most common category among the labelled articles nearest to its centre."""
    run = runs.clustering(spark, root)
    return runs.cluster_themes(spark, run, runs.assigned_gold(spark, _t(spark, root), run))


def export_projection(spark: SparkSession, root: str) -> DataFrame:
    """The clustered table: combined text, unscaled vector, both clusterings and plane coordinates."""
    t = _t(spark, root)
    inputs = C.clustering_input(t)
    texts = C.combined(t).select("id", "combined")
    plane = pca_kmeans(spark, root).select("id", "pc1", "pc2", F.col("cluster").alias("pca_cluster"))
    table = (
        inputs.join(texts, "id")
        .join(kmeans_fit(spark, root), "id")
        .join(plane, "id")
        .select("id", "combined", F.col("vector").alias("embedding"), "cluster", "pc1", "pc2", "pca_cluster")
    )
    out = fresh_dir(spark, "clustered")
    table.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- nearest centroid


def _centroids(t: Tables) -> tuple[list[str], list[list[float]]]:
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    gv = C.gold_vectors(t).where(F.col("target").isin(LABELS))
    rows = gv.groupBy("target").agg(Summarizer.mean(array_to_vector("vector")).alias("m")).collect()
    rows = sorted(rows, key=lambda r: r["target"])
    return [r["target"] for r in rows], [r["m"].toArray().tolist() for r in rows]


def nearest_centroid_predict(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _nearest_centroid(t, *_centroids(t))


def _nearest_centroid(t: Tables, labels: list[str], cents: list[list[float]]) -> DataFrame:
    idx, d2 = cluster.nearest_centre("vector", cents)
    names = F.array(*[F.lit(x) for x in labels])
    return C.current_vectors(t).select(
        "id", F.element_at(names, idx + 1).alias("predicted"), F.sqrt(d2).alias("distance")
    )


def _evaluated(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    pairs = curate.align_gold(C.articles(t, ("content",)), t.gold_labels).where(F.col("target").isin(LABELS))
    preds = nearest_centroid_predict(spark, root)
    return pairs.join(preds, "id").select("id", "gold_id", F.col("target").alias("truth"), "predicted")


# ---------------------------------------------------------------- classifier


def _report_dir(spark: SparkSession, name: str) -> str:
    """A new folder for each call: a fitted run can be reported on again."""
    return fresh_dir(spark, f"reports-{name}")


def _gold_predictions(spark: SparkSession, root: str, run: runs.ClassifierRun) -> DataFrame:
    """Every valid labelled row scored by ``run``, written once to a fresh folder and read back."""
    t = _t(spark, root)
    split = train_test_split(spark, root)
    scored = runs.score(spark, run, C.gold_texts(t).join(split, "gold_id"))
    path = fresh_dir(spark, "gold-predictions")
    scored.select("gold_id", "split", "target", "predicted", "probability").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _scoring_texts(t: Tables, articles: DataFrame) -> DataFrame:
    usable = articles.where(F.col("title").isNotNull() & F.col("content").isNotNull())
    return C.preprocessed(t, usable.select("id", "title", "content"))


def predict_proba(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = runs.seed_classifier(spark, root)
    scored = runs.score(spark, run, _scoring_texts(t, C.articles(t, C.TEXT)))
    return scored.select("id", "probs", "predicted", "probability")


def pseudo_label(spark: SparkSession, root: str) -> DataFrame:
    """Confident seed-model labels of the unlabelled, deduplicated pool, written with per-class counts."""
    t = _t(spark, root)
    run = runs.seed_classifier(spark, root)
    out = fresh_dir(spark, "pseudo-labels")
    runs.pseudo_labels(spark, t, run).drop("text").write.mode("errorifexists").parquet(f"{out}/labels")
    stored = spark.read.parquet(f"{out}/labels")
    stored.groupBy("target").count().write.mode("errorifexists").parquet(f"{out}/per_class")
    return stored


NEW_ARTICLES_FROM = "2024-09-01 00:00:00"


def label_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """Every article with a category: the hand-given label of its text where there is one, else the saved final model's prediction.

    The labelled articles are stored with their texts, beside the number of articles that people and the model put into each category.
    """
    t = _t(spark, root)
    arts = C.articles(t, C.TEXT).withColumn("_text", curate.text_key("content"))
    by_hand = curate.valid_gold(t.gold_labels).groupBy(curate.text_key("content").alias("_text")).agg(F.min_by("target", "gold_id").alias("hand_label"))
    scored = runs.score(spark, runs.self_training(spark, root).final, _scoring_texts(t, arts)).select("id", "predicted", "probability")
    rows = arts.join(by_hand, "_text", "left").join(scored, "id", "left")
    out = fresh_dir(spark, "labelled-corpus")
    rows.select("id", "title", "content", "hand_label", "predicted", "probability", F.coalesce("hand_label", "predicted", F.lit("")).alias("target")).write.mode("errorifexists").parquet(f"{out}/articles")
    stored = spark.read.parquet(f"{out}/articles")
    stored.groupBy("target").agg(F.count("hand_label").alias("by_hand"), F.count_if(F.col("hand_label").isNull()).alias("by_model")).write.mode("errorifexists").parquet(f"{out}/per_category")
    return stored.select("id", "hand_label", "predicted", "probability", "target")


# ---------------------------------------------------------------- embedding jobs


def embed_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, budget, report and store every article with its vector from the cached service output."""
    from newsprism.plans.jobs import embed_corpus

    return embed_corpus(spark, _t(spark, root), fresh_dir(spark, "embedded"))


def incremental_embedding(spark: SparkSession, root: str) -> DataFrame:
    from newsprism.plans.jobs import pending_embeddings

    return pending_embeddings(_t(spark, root))


# ---------------------------------------------------------------- clustering jobs


def kmeans_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    from newsprism.plans.jobs import clustering_job

    return clustering_job(spark, root, in_plane=False)


def pca_kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    from newsprism.plans.jobs import clustering_job

    return clustering_job(spark, root, in_plane=True)


def cluster_naming_job(spark: SparkSession, root: str) -> DataFrame:
    from newsprism.plans.jobs import name_clusters_with

    prompts = cluster_prompts(spark, root)
    return name_clusters_with(prompts, name_clusters(spark, root))
