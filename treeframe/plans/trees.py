"""Tree jobs over the review tables: fit, score, evaluate, compare. ``f(spark, tables_dir)``.

All jobs share one plan shape. The records are scanned once and collapsed to
one row per (side, [group], features, label) with a count: at most a few
hundred rows whatever the input size. Trees are grown from the training part
of that table (several trees at once where a job needs several) and the test
part is scored and evaluated from the same counts, so evaluation never reads
the records again. Only jobs that return one row per record (``tree_predict``)
read them a second time, and score them in place with one expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeframe.operators import domains as D
from treeframe.operators import features as FT
from treeframe.operators import lines as L
from treeframe.operators import stats, subsets, tree
from treeframe.plans import ingest
from treeframe.plans import review_model as RM
from treeframe.plans.statistics import DOCUMENT_FEATURES, DOCUMENT_LABEL, labelled_documents
from treeframe.session import materialize, scratch_path

THRESHOLD = tree.DEFAULT_LEAF_THRESHOLD


class ReviewModel:
    """The review records of a table folder, their split counts and the fitted tree."""

    def __init__(self, spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()):
        self.spark = spark
        self.tables_dir = tables_dir
        self.domains = RM.feature_domains(spark, tables_dir)
        self.labels = RM.label_values(spark, tables_dir)
        self.features = FT.review_features(RM.review_lines(spark, tables_dir), keep=extra)
        self.counts = RM.split_counts(self.features, extra)
        self._nodes = None

    @property
    def train(self) -> DataFrame:
        return self.counts.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.counts.where(~F.col("is_train"))

    def nodes(self, leaf_threshold: int = THRESHOLD) -> DataFrame:
        if self._nodes is None or leaf_threshold != THRESHOLD:
            nodes = RM.fit_reviews(self.train, self.domains, self.labels, leaf_threshold, weight="n")
            if leaf_threshold != THRESHOLD:
                return nodes
            self._nodes = nodes
        return self._nodes


def id3_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The ID3 node table grown on the training side, saved as a reusable model.

    The model goes to ``model_path``, or to a fresh location under the
    session's checkpoint folder; the table is returned as read back.
    """
    nodes = ReviewModel(spark, tables_dir).nodes()
    return RM.save_model(nodes, model_path or scratch_path(spark, "id3-model"))


def tree_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test-side record with the node reached, the prediction and whether it was right."""
    m = ReviewModel(spark, tables_dir)
    test_rows = RM.with_side(m.features).where(~F.col("is_train"))
    scored = tree.predict(test_rows, m.nodes(), RM.FEATURES, label=RM.LABEL)
    return scored.select(*L.LINE_KEY, "node_id", "prediction", "helpful", "is_correct")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the fitted tree: n_test, n_correct, accuracy_pct."""
    m = ReviewModel(spark, tables_dir)
    return RM.accuracy_of(RM.score_counts(m.test, m.nodes()))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per (actual, predicted) pair; a NULL prediction is its own group."""
    m = ReviewModel(spark, tables_dir)
    scored = RM.score_counts(m.test, m.nodes())
    return scored.groupBy("helpful", "prediction").agg(F.sum("n").cast("long").alias("n_rows"))


def leaf_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf and empty node with its training support and held-out hits."""
    m = ReviewModel(spark, tables_dir)
    nodes = m.nodes()
    scored = RM.score_counts(m.test, nodes)
    hits = scored.groupBy("node_id").agg(
        F.sum("n").cast("long").alias("n_test"),
        F.sum(F.when(F.col("is_correct"), F.col("n")).otherwise(0)).cast("long").alias("n_test_correct"),
    )
    terminal = nodes.where(F.col("kind").isin("leaf", "empty"))
    return terminal.join(hits, "node_id", "left").select(
        "node_id",
        "path",
        "kind",
        "prediction",
        F.col("n_rows").alias("n_train"),
        F.col("n_helpful").alias("n_train_helpful"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_test_correct", F.lit(0)).cast("long").alias("n_test_correct"),
    )


def split_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every split, each still-unused feature's gain and whether it was chosen."""
    m = ReviewModel(spark, tables_dir)
    nodes = m.nodes()
    at_splits = tree.visited_splits(m.train, nodes, RM.FEATURES)
    cands = at_splits.select(F.col("split_node_id").alias("node_id"), "used").distinct().select(
        "node_id", F.explode(F.array_except(F.array(*[F.lit(f) for f in RM.FEATURES]), F.col("used"))).alias("attribute")
    )
    rows = at_splits.withColumnRenamed("split_node_id", "node_id")
    g = stats.information_gain(rows, RM.FEATURES, RM.LABEL, m.domains, by=["node_id"], weight="n", candidates=cands)
    splits = nodes.where(F.col("kind") == "split").select("node_id", "path", "split_attribute")
    return g.join(splits, "node_id").select(
        "node_id", "path", "attribute", "gain", (F.col("attribute") == F.col("split_attribute")).alias("chosen")
    )


def majority_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the training majority label."""
    m = ReviewModel(spark, tables_dir)
    major = stats.majority_class(m.train, RM.LABEL, [True, False], weight="n").select(
        F.col(RM.LABEL).alias("prediction")
    )
    test = m.test.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_test"),
        F.coalesce(F.sum(F.when(F.col(RM.LABEL), F.col("n"))), F.lit(0)).cast("long").alias("_n_true"),
    )
    both = RM.one_row(major, test)
    n_correct = (
        F.when(F.col("prediction").isNull(), F.lit(0))
        .when(F.col("prediction"), F.col("_n_true"))
        .otherwise(F.col("n_test") - F.col("_n_true"))
        .cast("long")
    )
    return both.select(
        "prediction",
        "n_test",
        n_correct.alias("n_correct"),
        F.try_divide(100.0 * n_correct.cast("double"), F.col("n_test").cast("double")).alias("accuracy_pct"),
    )


def train_vs_test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted tree's accuracy on its own training rows and on the test rows."""
    m = ReviewModel(spark, tables_dir)
    scored = RM.score_counts(m.counts, m.nodes()).withColumn(
        "side", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    )
    sides = m.spark.createDataFrame([("train",), ("test",)], "side string")
    acc = RM.accuracy_of(scored, by=("side",))
    return sides.join(acc, "side", "left").select(
        "side",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        "accuracy_pct",
    )


# Thresholds compared by the sweep.
SWEEP_THRESHOLDS = (100, 1_000, 10_000, 100_000)


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Tree size and held-out accuracy per leaf threshold; all trees grow in one fit."""
    m = ReviewModel(spark, tables_dir)
    ths = F.array(*[F.lit(int(t)).cast("long") for t in thresholds])
    train = m.train.withColumn("leaf_threshold", F.explode(ths))
    nodes = RM.fit_reviews(
        train, m.domains, m.labels, "leaf_threshold", weight="n", tree_keys=("leaf_threshold",)
    )
    test = m.test.withColumn("leaf_threshold", F.explode(ths))
    scored = RM.score_counts(test, nodes, tree_keys=("leaf_threshold",))
    acc = RM.accuracy_of(scored, by=("leaf_threshold",))
    kinds = RM.node_kind_counts(nodes, by=("leaf_threshold",))
    found = kinds.join(acc, "leaf_threshold", "left")
    return every_variant(found, "leaf_threshold long", [(t,) for t in thresholds], m.test).select(
        "leaf_threshold", "n_splits", "n_leaves", "n_empty", "n_test", "n_correct", "accuracy_pct"
    )


def every_variant(found: DataFrame, schema: str, variants: list[tuple], test: DataFrame) -> DataFrame:
    """A row per variant. Without training rows a tree is one empty node, which is right about no test row."""
    n_test = test.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = found.sparkSession.createDataFrame(variants, schema)
    rows = rows.join(found, rows.columns, "left")
    empty = {"n_splits": 0, "n_leaves": 0, "n_empty": 1, "n_nodes": 1, "n_test": n_test, "n_correct": 0}
    rows = rows.withColumns({c: F.coalesce(c, F.lit(v)).cast("long") for c, v in empty.items() if c in found.columns})
    return rows.withColumn("accuracy_pct", F.try_divide(100.0 * F.col("n_correct").cast("double"), F.col("n_test").cast("double")))


N_FOLDS = 5


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, k: int = N_FOLDS) -> DataFrame:
    """k-fold cross-validated accuracy, folds keyed on the hash of review_id; one fit for all folds."""
    domains = RM.feature_domains(spark, tables_dir)
    labels = RM.label_values(spark, tables_dir)
    feats = FT.review_features(RM.review_lines(spark, tables_dir)).withColumn(
        "_fold", subsets.hash_fold("review_id", k)
    )
    counts = materialize(stats.compress(feats, ["_fold", *RM.FEATURES, RM.LABEL]))
    others = F.filter(F.array(*[F.lit(i) for i in range(k)]), lambda f: f != F.col("_fold"))
    train = counts.withColumn("fold", F.explode(others))
    nodes = RM.fit_reviews(train, domains, labels, THRESHOLD, weight="n", tree_keys=("fold",))
    test = counts.withColumn("fold", F.col("_fold"))
    scored = RM.score_counts(test, nodes, tree_keys=("fold",))
    acc = RM.accuracy_of(scored, by=("fold",))
    n_train = train.groupBy("fold").agg(F.sum("n").cast("long").alias("n_train"))
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    return folds.join(n_train, "fold", "left").join(acc, "fold", "left").select(
        "fold",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        "accuracy_pct",
    )


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy with each feature left out in turn ('none' keeps all); one fit."""
    m = ReviewModel(spark, tables_dir)
    variants = [("none", [])] + [(f, [f]) for f in RM.FEATURES]
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("dropped_feature"), F.array(*[F.lit(x) for x in drop]).cast("array<string>").alias("_excluded"))
            for name, drop in variants
        ]
    )
    train = m.train.select("*", F.inline(arr))
    nodes = tree.fit(
        train, RM.FEATURES, RM.LABEL, m.domains, m.labels, THRESHOLD,
        tree_keys=("dropped_feature", "_excluded"), weight="n", excluded="_excluded",
    ).drop("_excluded")
    test = m.test.select("*", F.inline(arr)).drop("_excluded")
    scored = RM.score_counts(test, nodes, tree_keys=("dropped_feature",))
    acc = RM.accuracy_of(scored, by=("dropped_feature",))
    size = nodes.groupBy("dropped_feature").agg(F.count(F.lit(1)).alias("n_nodes"))
    found = size.join(acc, "dropped_feature", "left")
    return every_variant(found, "dropped_feature string", [(name,) for name, _ in variants], m.test).select(
        "dropped_feature", "n_nodes", "n_test", "n_correct", "accuracy_pct"
    )


def per_marketplace_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tree per marketplace (field 0), all grown in the same fit."""
    m = ReviewModel(spark, tables_dir, extra=("marketplace",))
    return RM.fit_reviews(m.train, m.domains, m.labels, THRESHOLD, weight="n", tree_keys=("marketplace",))


def wide_preset_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree with marketplace and product category added, over the declared wide domains."""
    domains = RM.feature_domains(spark, tables_dir, "review_wide")
    labels = RM.label_values(spark, tables_dir, "review_wide")
    feats = FT.review_features(RM.review_lines(spark, tables_dir), keep=("marketplace", "product_category"))
    train = feats.where(subsets.is_train("review_id"))
    counts = stats.compress(train, [*RM.WIDE_FEATURES, RM.LABEL])
    return RM.fit_reviews(counts, domains, labels, THRESHOLD, features=RM.WIDE_FEATURES, weight="n")


def accuracy_by_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted tree's held-out accuracy per marketplace."""
    m = ReviewModel(spark, tables_dir, extra=("marketplace",))
    nodes = RM.fit_reviews(m.train, m.domains, m.labels, THRESHOLD, weight="n")
    scored = RM.score_counts(m.test, nodes)
    return RM.accuracy_of(scored, by=("marketplace",)).select("marketplace", "n_test", "n_correct", "accuracy_pct")


def document_quality_tree(spark: SparkSession, tables_dir: str, leaf_threshold: int = 20) -> DataFrame:
    """ID3 tree of document quality from lang, source and text bucket, domains inferred from the rows."""
    rows = labelled_documents(spark, tables_dir)
    counts = stats.compress(rows, [*DOCUMENT_FEATURES, DOCUMENT_LABEL])
    counts = materialize(counts)
    domains = D.infer_domains(counts, DOCUMENT_FEATURES)
    label_dom = D.infer_domains(counts, [DOCUMENT_LABEL])
    labels = D.label_values_from(label_dom, DOCUMENT_LABEL)
    nodes = tree.fit(counts, DOCUMENT_FEATURES, DOCUMENT_LABEL, domains, labels, leaf_threshold, weight="n")
    return nodes.drop("label_counts")


def review_job(
    lines: DataFrame,
    model_path: str | None = None,
    leaf_threshold: int = THRESHOLD,
    header: str | None = L.REVIEW_HEADER,
    domains: DataFrame | None = None,
    labels: list | None = None,
    ingest_dir: str | None = None,
) -> DataFrame:
    """The whole review job on a table of lines (file_name, line_no, line).

    With ``header=None`` the first line of the first file is taken as the header.
    ``domains`` and ``labels`` declare the feature values and the label's order;
    without them the review preset's are used. With ``ingest_dir`` the lines are
    first written there, records as features and malformed lines with the reason
    (``ingest.quarantine_table`` reads those), and everything else works on that table.

    One aggregation classifies and counts every line (header, malformed,
    training or test record, by features and label); the tree is fitted from
    the training counts, optionally saved, and scored on the test counts.
    Columns: n_lines, n_header, n_malformed, n_train, n_test, n_correct,
    accuracy_pct, n_splits, n_leaves, n_empty.
    """
    spark = lines.sparkSession
    header = header if header is not None else L.first_line_header(lines) or ""
    if ingest_dir:
        feats = ingest.read_ingest(spark, ingest.write_ingest(lines, ingest_dir, header))
    else:
        feats = ingest.classified_rows(lines, header)
    feats = feats.withColumn("is_train", F.when(F.col("line_kind") == "record", subsets.is_train("review_id")))
    counts = materialize(stats.compress(feats, ["line_kind", "is_train", *RM.FEATURES, RM.LABEL]))
    recs = counts.where(F.col("line_kind") == "record")
    domains = domains if domains is not None else RM.preset_domain_table(spark)
    nodes = RM.fit_reviews(recs.where("is_train"), domains, labels or RM.REVIEW_LABEL_TEXTS, leaf_threshold, weight="n")
    if model_path:
        nodes = RM.save_model(nodes, model_path)
    acc = RM.accuracy_of(RM.score_counts(recs.where(~F.col("is_train")), nodes))
    tally = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("line_kind") == "header", F.col("n"))), F.lit(0)).cast("long").alias("n_header"),
        F.coalesce(F.sum(F.when(F.col("line_kind") == "malformed", F.col("n"))), F.lit(0)).cast("long").alias("n_malformed"),
        F.coalesce(F.sum(F.when((F.col("line_kind") == "record") & F.col("is_train"), F.col("n"))), F.lit(0)).cast("long").alias("n_train"),
    )
    kinds = RM.node_kind_counts(nodes)
    return RM.one_row(tally, acc, kinds).select(
        "n_lines", "n_header", "n_malformed", "n_train", "n_test", "n_correct", "accuracy_pct",
        "n_splits", "n_leaves", "n_empty",
    )


def tree_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depth of the fitted tree: its nodes by kind, and the training and held-out
    rows that end at that depth with the held-out accuracy there, to see where
    extra depth stops paying off. Held-out rows are scored from the collapsed
    counts, so the records are read once."""
    m = ReviewModel(spark, tables_dir)
    nodes = m.nodes()
    scored = RM.score_counts(m.test, nodes)
    hits = scored.groupBy("node_id").agg(
        F.sum("n").cast("long").alias("_n_test"),
        F.sum(F.when(F.col("is_correct"), F.col("n")).otherwise(0)).cast("long").alias("_n_correct"),
    )
    per_node = nodes.join(hits, "node_id", "left")
    terminal = F.col("kind").isin("leaf", "empty")
    out = per_node.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("kind") == "split").alias("n_splits"),
        F.count_if(F.col("kind") == "leaf").alias("n_leaves"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.coalesce(F.sum(F.when(terminal, F.col("n_rows"))), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.sum("_n_test"), F.lit(0)).cast("long").alias("n_test"),
        F.coalesce(F.sum("_n_correct"), F.lit(0)).cast("long").alias("n_correct"),
    )
    return out.withColumn(
        "accuracy_pct", F.try_divide(100.0 * F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    )
