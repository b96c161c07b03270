"""An interpretable, rule-based document quality classifier.

Based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008): every path from the
root of a shallow tree is a candidate rule, and lasso logistic regression selects the useful ones.
The fitted model is a single Spark expression, so scoring needs no Python UDF and no shuffle.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendscope.llm.corpus import in_fold, read_table
from sendscope.llm.text_statistics import with_text_counts
from sendscope.sources.workspace import materialize

_PATTERNS = {
    "n_shouts": r"\p{Lu}{2,}",
    "n_numbers": r"[0-9]+",
    "n_stops": r"[.,;:]",
    "n_exclamations": r"[!?]",
}
# Maps each statistic to its numerator column and optional denominator column.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "numbers_per_word": ("n_numbers", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}
# Matches a split condition in a Spark decision tree's ``toDebugString`` output.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def column(self) -> Column:
        """Return the probability of good quality, computed from the ``with_statistics`` columns."""
        terms = [
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``. All statistics are 0 for null or empty text."""
        return with_statistics(documents, "doc_id").select(
            "doc_id", self.column().alias("score")
        )


def with_statistics(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the ``STATISTICS`` columns, which depend only on the text."""
    statistics = [
        (
            F.col(numerator) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
        ).alias(name)
        for name, (numerator, denominator) in STATISTICS.items()
    ]
    return with_text_counts(documents, *keep_cols, **_PATTERNS).select(
        *keep_cols, *statistics
    )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.002,
    max_iter: int = 40,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble to the ``quality`` (0 or 1) of each ``doc_id`` in ``labels``.

    At most ``max_examples`` labelled documents are sampled. Null labels and labels without a
    matching document are ignored. Multiple labels for one id are resolved by majority vote, and
    ties are dropped. Unless both classes are present, the model has no rules and predicts the
    smoothed positive rate.
    """
    examples = materialize(_sample_examples(documents, labels, max_examples, seed))
    num_pos, num_neg = examples.agg(
        *(F.count_if(F.col("label") == value) for value in (1, 0))
    ).first()
    rules = (
        _generate_rules(examples, num_trees, max_depth, seed)
        if num_pos and num_neg
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_pos + 1) / (num_neg + 1)), {})
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=max_iter
    )
    model = lasso.fit(
        _with_features(examples, [_rule_indicator(rule) for rule in rules])
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample training examples in a deterministic order, regardless of input partitioning.

    Statistics are computed only for the sampled documents.
    """
    votes = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    resolved = votes.agg(F.avg("quality").alias("share")).filter(F.col("share") != 0.5)
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled = (
        resolved.join(documents, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    sampled_labels = F.broadcast(
        sampled.select("doc_id", F.round("share").alias("label"))
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return (
        with_statistics(texts, "doc_id", "label")
        .orderBy(sample_key, *STATISTICS)
        .limit(max_examples)
    )


def _generate_rules(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    model = forest.fit(_with_features(examples, [F.col(name) for name in STATISTICS]))
    return sorted(
        {rule for tree in model.trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def parse_tree_paths(debug_string: str) -> list[Rule]:
    """Return one rule per root-to-node path, keeping only each feature's tightest bounds."""
    feature_names, path, rules = list(STATISTICS), {}, []
    for indent, feature_index, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {level: cond for level, cond in path.items() if level < len(indent)}
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], op == ">", float(threshold)
        )
        tightest_bounds = {(cond.statistic, cond.above): cond for cond in path.values()}
        rules.append(tuple(sorted(tightest_bounds.values())))
    return rules


def _with_features(examples: DataFrame, features: list[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )


def _rule_indicator(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule)).cast("double")


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a model trained with a third of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_rule_ensemble(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
