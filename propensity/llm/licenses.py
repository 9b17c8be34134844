"""Detect licence notices with a trained paragraph classifier. Inference uses only built-in Spark SQL functions.

A multinomial logistic regression on binary unigram and bigram features distinguishes the licence families from each
other and from an *unknown* class, whose probability is calibrated on held-out examples. A prediction is *confirmed*
if the paragraph also contains most of one of that family's templates.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from propensity.functions.values import sql_text
from propensity.llm.license_examples import (
    MIN_SIMILARITY,
    extract_ngrams,
    build_labelled_examples,
    sample_background_paragraphs,
    split_paragraphs,
    compute_template_weights,
    extract_words,
)
from propensity.llm.license_texts import PROPRIETARY, UNKNOWN, build_labelled_notices
from propensity.llm.tables import (
    create_literal_table,
    let,
    row_key,
    text_hash,
    select_texts,
)
from propensity.runtime import run_concurrently, checkpoint_dataframe

MAX_NOTICE_CHARS = 4 << 20

_EXAMPLES_PER_FAMILY = 240

_PARAGRAPH_KEY = ["key", "paragraph_no", "part_no"]


def _log_sum_exp(logits: Sequence[Column]) -> Column:
    def shifted_log_sum(values: Column, max_value: Column) -> Column:
        return max_value + log(
            aggregate(values, lit(0.0), lambda acc, value: acc + exp(value - max_value))
        )

    return let(
        array(*logits),
        lambda values: let(
            array_max(values), lambda max_value: shifted_log_sum(values, max_value)
        ),
    )


class LicenseModel(NamedTuple):
    """A trained licence classifier.

    Its tables are safe to broadcast: they hold only n-grams from the training notices, whose total size is capped.

    Attributes:
        families: The licence families in label order; the unknown class takes the next label.
        weights: One row per ``gram``, with its ``feature`` index and per-class ``weights``.
        intercepts: The intercept of each class.
        calibration: The Platt scaling slope and offset applied to the log-odds of being a notice.
        cues: Cue words. A paragraph must contain at least one to be classified as a notice.
        templates: The weight (``share``) of each ``gram``, per ``family`` and ``template``.
    """

    families: list[str]
    weights: DataFrame
    intercepts: list[float]
    calibration: tuple[float, float]
    cues: list[str]
    templates: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        notices: Sequence[tuple[str, str]] | None = None,
        background_paragraphs: int = 2_000,
    ) -> "LicenseModel":
        """Train on variants of ``notices`` (see ``build_labelled_notices``) and a sample of background paragraphs.

        At most ``background_paragraphs`` are sampled from ``docs`` and labelled unknown. A second model is trained
        with a fifth of the templates held out, and its log-odds on those calibrate the unknown class by Platt scaling.
        """
        spark, notices = docs.sparkSession, sorted(
            set(notices or build_labelled_notices())
        )
        family_counts = Counter(family for family, _ in notices)
        if (
            UNKNOWN not in family_counts
            or len(family_counts) < 2
            or sum(len(text) for _, text in notices) > MAX_NOTICE_CHARS
        ):
            raise ValueError(
                f"notices need a family and the class {UNKNOWN}, in at most {MAX_NOTICE_CHARS} characters"
            )
        classes = [*sorted(set(family_counts) - {UNKNOWN}), UNKNOWN]
        rows = [
            (
                f,
                classes.index(f),
                text,
                max(math.ceil(_EXAMPLES_PER_FAMILY / family_counts[f]), 2),
            )
            for f, text in notices
        ]
        notices_df = create_literal_table(
            spark, rows, "family string, label int, template string, n_variants int"
        )
        notices_df = notices_df.withColumn(
            "words", extract_words(col("template"))
        ).withColumn("grams", extract_ngrams(col("words")))
        templates = compute_template_weights(notices_df)
        background = sample_background_paragraphs(
            docs, templates, background_paragraphs
        )

        vectoriser = CountVectorizer(
            inputCol="grams",
            outputCol="features",
            binary=True,
            vocabSize=MAX_NOTICE_CHARS,
        )
        vectoriser = vectoriser.fit(notices_df)
        examples = build_labelled_examples(notices_df, background, len(classes) - 1)
        examples = checkpoint_dataframe(
            vectoriser.transform(examples).drop("grams").coalesce(1)
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        fit_jobs = [
            partial(estimator.copy().fit, train_df)
            for train_df in (examples, examples.filter("NOT held_out"))
        ]
        full_model, calibration_model = run_concurrently(spark, *fit_jobs)

        calibration = _fit_platt_scaling(
            _collect_log_odds(calibration_model, examples.filter("held_out").collect())
        )
        intercepts = list(map(float, full_model.interceptVector))
        weights = dict(
            zip(
                vectoriser.vocabulary, full_model.coefficientMatrix.toArray().T.tolist()
            )
        )
        weight_rows = (
            (gram, feature, weights[gram]) for feature, gram in enumerate(weights)
        )
        weights_df = create_literal_table(
            spark, weight_rows, "gram string, feature int, weights array<double>"
        )
        by_gram = (
            background.select(explode("grams").alias("gram"))
            .join(broadcast(weights_df), "gram")
            .groupBy("gram")
        )
        cues = _select_cue_words(
            weights, intercepts, calibration, dict(by_gram.count().collect())
        )
        return cls(classes[:-1], weights_df, intercepts, calibration, cues, templates)

    def classify_paragraphs(self, docs: DataFrame) -> DataFrame:
        """Return the paragraphs that are more likely than not to be a notice, with their ``grams``.

        Each row has the predicted ``family``, its ``probability``, and ``p_unknown``. Ties go to the first family by
        name. Paragraphs without any of the ``cues`` are always unknown, so they are filtered out before the shuffle.
        """
        cues = ", ".join(map(sql_text, self.cues))
        cue_filter = expr(
            f"explode(filter(array(words), found -> exists(found, word -> word IN ({cues})))) AS word"
        )
        words = (
            split_paragraphs(docs)
            .withColumn("words", extract_words(col("paragraph")))
            .select(*_PARAGRAPH_KEY, cue_filter)
        )
        next_words = F.slice("word", 2, size("word")).alias("following")
        pairs = words.select(*_PARAGRAPH_KEY, inline(arrays_zip("word", next_words)))
        gram = explode(array("word", concat("word", lit(" "), "following"))).alias(
            "gram"
        )
        matched_grams = pairs.select(*_PARAGRAPH_KEY, gram).join(
            broadcast(self.weights.select("gram", "feature")), "gram"
        )
        feature_sets = matched_grams.groupBy(_PARAGRAPH_KEY).agg(
            collect_set("feature").alias("features")
        )

        features = feature_sets.select(
            *_PARAGRAPH_KEY, explode("features").alias("feature")
        )
        logit_aggs = [
            (F.sum(col("weights")[k]) + bias).alias(f"logit_{k}")
            for k, bias in enumerate(self.intercepts)
        ]
        scored = features.join(broadcast(self.weights), "feature").groupBy(
            _PARAGRAPH_KEY
        )
        scored = scored.agg(collect_list("gram").alias("grams"), *logit_aggs)

        *logits, unknown_logit = [
            col(f"logit_{k}") for k in range(len(self.intercepts))
        ]
        scored = scored.withColumns(
            {"total": _log_sum_exp(logits), "best": array_max(array(*logits))}
        )
        slope, offset = self.calibration
        p_unknown = 1 / (1 + exp(slope * (col("total") - unknown_logit) + offset))
        family = element_at(
            lit(self.families), array_position(array(*logits), col("best")).cast("int")
        )
        probability = (1 - p_unknown) * exp(col("best") - col("total"))
        return scored.filter(p_unknown < 0.5).select(
            *_PARAGRAPH_KEY,
            family.alias("family"),
            probability.alias("probability"),
            p_unknown.alias("p_unknown"),
            "grams",
        )

    def find_notices(
        self, docs: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> DataFrame:
        """Return each predicted notice with its family's nearest ``template``, ``similarity`` and ``confirmed`` flag."""
        predictions = self.classify_paragraphs(docs)
        prediction_cols = [name for name in predictions.columns if name != "grams"]
        grams = predictions.select(*prediction_cols, explode("grams").alias("gram"))
        by_template = grams.join(
            broadcast(self.templates), ["family", "gram"], "left"
        ).groupBy(*prediction_cols, "template")
        similarities = by_template.agg(
            F.round(zeroifnull(F.sum("share")), 9).alias("similarity")
        )
        nearest = similarities.groupBy(prediction_cols).agg(
            F.max(struct("similarity", "template")).alias("nearest")
        )
        return nearest.select(*prediction_cols, "nearest.*").withColumn(
            "confirmed", col("similarity") >= min_similarity
        )

    def scan(
        self, docs: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> DataFrame:
        """Return each row's ``doc_id``, top-scoring ``license``, and the ``probability`` of that licence's best notice.

        The n-th confirmed notice in a text adds its probability divided by n squared to its family's score, because
        a text states its own licence first and mentions others later. Any licence grant outranks a proprietary
        notice, since grants often open with a reservation of rights. Ties go to the last family by name.
        ``families`` lists all confirmed families and ``notices`` lists every predicted paragraph, indexed from 0,
        regardless of text length. Without a confirmed notice (e.g. for a null or empty text), the licence is
        ``unknown`` and the probability is null.
        Duplicate rows, and rows with a duplicate or null id, each get the result for their own text.
        """
        notices = self.find_notices(docs, min_similarity)

        def score_family(family: Column) -> Column:
            family_probs = transform(
                "confirmed",
                lambda notice: when(notice["family"] == family, notice["probability"]),
            )
            weighted = array_compact(
                transform(
                    family_probs, lambda probability, n: probability / (n + 1) ** 2
                )
            )
            score = aggregate(weighted, lit(0.0), lambda acc, weight: acc + weight)
            rank = struct(
                (family != PROPRIETARY).alias("grants"), score.alias("evidence")
            ).alias("rank")
            return struct(
                rank,
                family.alias("family"),
                array_max(family_probs).alias("probability"),
            )

        per_text = (
            notices.groupBy("key")
            .agg(
                sort_array(collect_list(struct(*notices.columns[1:]))).alias("notices")
            )
            .withColumn(
                "confirmed", F.filter("notices", lambda notice: notice["confirmed"])
            )
            .withColumn("families", sort_array(array_distinct("confirmed.family")))
            .withColumn("best", array_max(transform("families", score_family)))
        )
        joined = (
            select_texts(docs, text_hash())
            .select("doc_id", row_key().alias("key"))
            .join(per_text, "key", "left")
        )
        array_cols = [
            coalesce(name, array()).alias(name) for name in ("families", "notices")
        ]
        license_col = coalesce("best.family", lit(UNKNOWN)).alias("license")
        return joined.select("doc_id", license_col, "best.probability", *array_cols)


def _select_cue_words(
    weights: Mapping[str, list[float]],
    intercepts: list[float],
    calibration: tuple[float, float],
    gram_counts: Mapping[str, int],
) -> list[str]:
    """Return cue words such that a paragraph containing none of them cannot be classified as a notice.

    Words are excluded greedily, most frequent first, provided no paragraph of excluded words alone could be a notice.
    """
    (slope, offset), grams_by_word = calibration, defaultdict(list)
    for gram in weights:
        for word in set(gram.split()):
            grams_by_word[word].append(gram)
    excluded, upper_bounds = set(), [bias - intercepts[-1] for bias in intercepts[:-1]]
    for word in sorted(
        grams_by_word, key=lambda word: (-gram_counts.get(word, 0), word)
    ):
        added_weights = [
            weights[gram]
            for gram in grams_by_word[word]
            if set(gram.split()) - {word} <= excluded
        ]
        new_bounds = [
            bound + sum(max(row[k] - row[-1], 0) for row in added_weights)
            for k, bound in enumerate(upper_bounds)
        ]
        if slope > 0 > slope * math.log(sum(map(math.exp, new_bounds))) + offset:
            excluded.add(word)
            upper_bounds = new_bounds
    return sorted(grams_by_word.keys() - excluded)


def _collect_log_odds(
    model: LogisticRegressionModel, examples: Sequence[Row]
) -> list[tuple[bool, float]]:
    """Return ``(is_notice, predicted log-odds)`` per example. Runs on the driver, so the input must be bounded."""
    weights = model.coefficientMatrix.toArray().T.tolist()
    intercepts = list(model.interceptVector)

    def score_example(example: Row) -> tuple[bool, float]:
        *logits, unknown_logit = map(
            sum,
            zip(
                intercepts, *[weights[feature] for feature in example.features.indices]
            ),
        )
        notice_logit = max(logits) + math.log(
            sum(math.exp(logit - max(logits)) for logit in logits)
        )
        return example.label < len(logits), float(notice_logit - unknown_logit)

    return list(map(score_example, examples))


def _fit_platt_scaling(
    examples: Sequence[tuple[bool, float]], steps: int = 30
) -> tuple[float, float]:
    """Fit a logistic slope and offset with Newton's method. Platt's smoothed targets keep the solution finite."""
    n_positives = sum(is_notice for is_notice, _ in examples)
    targets = {
        True: (n_positives + 1) / (n_positives + 2),
        False: 1 / (len(examples) - n_positives + 2),
    }
    slope = offset = 0.0
    for _ in range(steps):
        predictions = [
            (x, targets[is_notice], (1 + math.tanh((slope * x + offset) / 2)) / 2)
            for is_notice, x in examples
        ]
        g0, g1 = (
            sum((p - target) * x**k for x, target, p in predictions) for k in range(2)
        )
        h0, h1, h2 = (
            sum(p * (1 - p) * x**k for x, _, p in predictions) for k in range(3)
        )
        determinant = h0 * h2 - h1 * h1 + 1e-12
        slope, offset = (
            slope - (h0 * g1 - h1 * g0) / determinant,
            offset - (h2 * g0 - h1 * g1) / determinant,
        )
    return slope, offset
