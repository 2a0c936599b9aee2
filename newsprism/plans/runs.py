"""Fitted runs shared by several reports: clusterings and classifiers.

A fit is expensive and many reports read the same one (samples, names,
silhouettes, evaluations).  Each fit is run once per state of the input
folder and Python process, its state saved under a fresh folder of the workspace,
and later reports reload it from there, as a separate scoring job would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import classify, cluster, curate
from newsprism.operators.boosting import BoostedTrees, fit_boosted_trees
from newsprism.operators.features import Projection, Scaler, fit_pca, fit_scaler
from newsprism.plans import corpus as C
from newsprism.sources.tables import Tables, folder_state
from newsprism.workspace import fresh_dir, materialize

KMEANS_K = 4
KMEANS_STARTS = 30
KMEANS_MAX_ROUNDS = 500
KMEANS_SEED = 3
PCA_KMEANS_SEED = 42
PCA_COMPONENTS = 2


@dataclass
class ClusteringRun:
    folder: str
    scaler_path: str
    centres_path: str
    assignment_path: str
    projection_path: str | None
    inertia: float


@dataclass
class ClassifierRun:
    folder: str
    vocabulary_path: str
    model_path: str


_CLUSTERINGS: dict[tuple, ClusteringRun] = {}
_CLASSIFIERS: dict[tuple, ClassifierRun] = {}


def clustering(spark: SparkSession, root: str, in_plane: bool = False) -> ClusteringRun:
    """Scaler, (projection,) best-of-30 k-means and its assignment, fitted once and saved."""
    key = (root, folder_state(spark, root), in_plane)
    if key in _CLUSTERINGS:
        return _CLUSTERINGS[key]
    t = Tables(spark, root)
    folder = fresh_dir(spark, "pca-kmeans" if in_plane else "kmeans")
    inputs = materialize(C.clustering_input(t))
    scaler = fit_scaler(inputs, "vector")
    z = scaler.transform(inputs, "vector", "z")
    scaler.save(spark, f"{folder}/scaler")
    projection_path = None
    points = z.select("id", "z")
    seed = KMEANS_SEED
    if in_plane:
        proj = fit_pca(points, PCA_COMPONENTS, "z")
        projection_path = f"{folder}/projection"
        proj.save(spark, projection_path)
        points = proj.transform(points, "z").select("id", F.array("pc1", "pc2").alias("z"))
        seed = PCA_KMEANS_SEED
    assignment, fit = cluster.kmeans_multi_start(
        points, KMEANS_K, KMEANS_STARTS, seed, max_rounds=KMEANS_MAX_ROUNDS
    )
    fit.save(spark, f"{folder}/centres")
    assignment.write.mode("errorifexists").parquet(f"{folder}/assignment")
    run = ClusteringRun(folder, f"{folder}/scaler", f"{folder}/centres", f"{folder}/assignment",
                        projection_path, fit.inertia)
    _CLUSTERINGS[key] = run
    return run


def load_assignment(spark: SparkSession, run: ClusteringRun) -> DataFrame:
    return spark.read.parquet(run.assignment_path)


def assign_with_saved(spark: SparkSession, run: ClusteringRun, rows: DataFrame, in_col: str = "vector") -> DataFrame:
    """Reload the saved scaler (and projection) and centres, and assign ``rows``: adds cluster, distance."""
    scaler = Scaler.load(spark, run.scaler_path)
    labels, centres = cluster.KMeansFit.load_centres(spark, run.centres_path)
    z = scaler.transform(rows, in_col, "z")
    if run.projection_path:
        proj = Projection.load(spark, run.projection_path)
        z = proj.transform(z, "z").withColumn("z", F.array("pc1", "pc2")).drop("pc1", "pc2")
    return cluster.assign(z, centres, labels, in_col="z")


def assigned_gold(spark: SparkSession, t: Tables, run: ClusteringRun) -> DataFrame:
    """Labelled articles with a current vector and a valid target, each in the cluster of its nearest saved centre."""
    rows = C.gold_vectors(t).where(F.col("target").isin(list(curate.LABELS)))
    return materialize(assign_with_saved(spark, run, rows.select("id", "target", "vector")).select("id", "target", "cluster"))


def cluster_themes(spark: SparkSession, run: ClusteringRun, assigned: DataFrame) -> DataFrame:
    """Theme, votes and labelled members of every saved centre, also of those without labelled members."""
    labels, _ = cluster.KMeansFit.load_centres(spark, run.centres_path)
    centres = spark.createDataFrame([(int(label),) for label in labels], "cluster INT")
    named = cluster.majority_label(assigned, assigned, curate.LABELS)
    return centres.join(named, "cluster", "left").select(
        "cluster", "theme", F.coalesce("votes", F.lit(0)).alias("votes"), F.coalesce("labelled", F.lit(0)).alias("labelled")
    )


def seed_classifier(spark: SparkSession, root: str) -> ClassifierRun:
    """TF-IDF and boosted trees fitted on the training split of the valid labelled rows."""
    key = (root, folder_state(spark, root))
    if key in _CLASSIFIERS:
        return _CLASSIFIERS[key]
    t = Tables(spark, root)
    folder = fresh_dir(spark, "seed-classifier")
    texts = C.gold_texts(t)
    split = curate.train_test_split(curate.valid_gold(t.gold_labels)).select("gold_id", "split")
    train = texts.join(split, "gold_id").where(F.col("split") == "train").persist()
    labels = list(curate.LABELS)
    vocab = classify.fit_tfidf(train)
    [model] = fit_boosted_trees([classify.featurize(vocab, train)], labels, classify.SEED_MODEL, key="gold_id")
    vocab.write().save(f"{folder}/vocabulary")
    model.save(spark, f"{folder}/model")
    train.unpersist()
    run = ClassifierRun(folder, f"{folder}/vocabulary", f"{folder}/model")
    _CLASSIFIERS[key] = run
    return run


def load_classifier(spark: SparkSession, run: ClassifierRun):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(run.vocabulary_path), BoostedTrees.load(spark, run.model_path)


def score(spark: SparkSession, run: ClassifierRun, texts: DataFrame) -> DataFrame:
    """Reload a saved classifier and add probs, predicted and probability to ``texts`` (column ``text``)."""
    vocab, model = load_classifier(spark, run)
    return model.predict(classify.featurize(vocab, texts))


@dataclass
class SelfTrainingRun:
    seed: ClassifierRun
    final: ClassifierRun
    pseudo_labels_path: str


_SELF_TRAINING: dict[tuple, SelfTrainingRun] = {}
PSEUDO_LABEL_THRESHOLD = 0.8


def unlabelled_pool(t: Tables) -> DataFrame:
    """Articles whose body is not labelled, one per distinct body (lowest id), with a combined text."""
    pool = curate.exclude_labelled(C.articles(t, C.TEXT), t.gold_labels, key="content")
    pool = curate.dedup_first(pool.select("id", "title", "content"), keep=["id", "title"])
    return C.with_combined(pool).where(F.col("combined").isNotNull()).select("id", "title", "content", "combined")


def scored_pool(spark: SparkSession, t: Tables, seed_run: ClassifierRun) -> DataFrame:
    """Every pool row with the seed model's most probable label: (id, combined, predicted, probability, text).

    Stored, so that a filter on the probability does not run the text functions a second time.
    """
    pool = unlabelled_pool(t)
    texts = C.preprocessed(t, pool.select("id", "title", "content"))
    return materialize(score(spark, seed_run, pool.select("id", "combined").join(texts, "id")).select(
        "id", "combined", "predicted", "probability", "text"))


def pseudo_labels(spark: SparkSession, t: Tables, seed_run: ClassifierRun,
                  threshold: float = PSEUDO_LABEL_THRESHOLD) -> DataFrame:
    """Pool rows the seed model labels with top probability at least ``threshold``."""
    return scored_pool(spark, t, seed_run).where(F.col("probability") >= threshold).select(
        "id", "combined", F.col("predicted").alias("target"), "probability", "text"
    )


def self_training(spark: SparkSession, root: str) -> SelfTrainingRun:
    """Seed model, materialised pseudo-labels, then a fresh vocabulary and final model on them only."""
    key = (root, folder_state(spark, root))
    if key in _SELF_TRAINING:
        return _SELF_TRAINING[key]
    t = Tables(spark, root)
    seed_run = seed_classifier(spark, root)
    folder = fresh_dir(spark, "self-training")
    labels_path = f"{folder}/pseudo_labels"
    pseudo_labels(spark, t, seed_run).write.mode("errorifexists").parquet(labels_path)
    stored = spark.read.parquet(labels_path)
    split = curate.train_test_split(stored, key="id").where(F.col("split") == "train")
    train = split.select("id", "target", "text").persist()
    labels = list(curate.LABELS)
    vocab = classify.fit_tfidf(train)
    [model] = fit_boosted_trees([classify.featurize(vocab, train)], labels, classify.FINAL_MODEL)
    vocab.write().save(f"{folder}/vocabulary")
    model.save(spark, f"{folder}/model")
    train.unpersist()
    run = SelfTrainingRun(seed_run, ClassifierRun(folder, f"{folder}/vocabulary", f"{folder}/model"), labels_path)
    _SELF_TRAINING[key] = run
    return run
