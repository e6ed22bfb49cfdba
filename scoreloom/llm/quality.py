"""Quality filtering with per-language perplexity thresholds, using a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.kneser_ney import CrossFittedModel, TrigramModel
from scoreloom.llm.storage import stored
from scoreloom.llm.texts import select_id_and_text
from scoreloom.operators.quantiles import grouped_quantiles
from scoreloom.runtime import materialize_lookup_table


def classify_quality(
    docs: DataFrame,
    model: TrigramModel | CrossFittedModel,
    quantile: float = 0.9,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``threshold`` and a ``kept`` flag for each row.

    The threshold is the exact, linearly interpolated ``quantile`` of the language's perplexities. Rows at or below it
    are kept. Rows with a null language form their own group. A text with no words has a null perplexity and is not
    kept. Duplicate rows are each counted and returned. If ``docs`` includes the trusted documents, pass a cross-fitted
    model: a plain model overfits its training data, which would lower the thresholds.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("The quantile must lie from 0 to 1.")
    texts = select_id_and_text(docs, key, text, lang=F.col(language).cast("string"))
    perplexities = model.perplexity(texts.filter(F.col("text").rlike(r"\S"))).drop(
        "n_tokens"
    )
    scored = stored(texts.drop("text").join(perplexities, "doc_id", "left"))

    counts = (
        scored.dropna(subset="perplexity")
        .groupBy("lang", "perplexity")
        .count()
        .toDF("lang", "value", "n")
    )
    thresholds = grouped_quantiles(
        counts, ["lang"], {"threshold": quantile}
    ).selectExpr("lang AS own", "threshold")
    with_thresholds = scored.join(
        materialize_lookup_table(thresholds), F.expr("lang <=> own"), "left"
    )
    return with_thresholds.selectExpr(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        "(perplexity <= threshold) IS TRUE AS kept",
    )
