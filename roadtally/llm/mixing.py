"""Mix sources to target weights with word-level precision.

Each source gets a word budget, filled first with as many full epochs as fit. For the remainder, its documents are
ordered by hash and taken until the budget is met, truncating the last one. That cutoff document is found with prefix
sums over narrow rows, so the full texts only need to be scanned and compared against the cutoff.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import WORD_CHARACTER
from roadtally.llm.batches import temp_column_name
from roadtally.llm.prefix_sums import with_exclusive_prefix_sum
from roadtally.operators.joins import join_lookup
from roadtally.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Target composition of a data mix.

    ``weights`` is either a mapping from source name to weight (unlisted sources get zero) or a function of the
    source's zero-based position in code point order, nulls last. A budget of ``total`` times the corpus word count is
    split by weight. Each source is capped at ``max_epochs`` times its own word count; any excess is redistributed.
    """

    weights: Mapping[str | None, float] | Callable[[Column], Column]
    total: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.total < 0 or self.max_epochs <= 0:
            raise ValueError(
                "total must not be negative and max_epochs must be positive"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's word count ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` from it.

    ``docs`` must have ``doc_id``, ``source`` and ``text``. The words taken from a source, including repeats, sum to
    its rounded target. The result depends only on the rows and the seed, not on partitioning.

    A null source is treated as a separate source. Null or empty texts have size 0 and contribute nothing. Ids may be
    null or duplicated. Rows with the same id, source and text all count and are treated identically: if the cutoff
    falls on them, they split the remaining budget equally, rounded down. Other columns are preserved unless they
    collide with the four output columns. Empty input yields an empty plan.
    """
    size = F.coalesce(
        F.regexp_count("text", F.lit(f"{WORD_CHARACTER}+")), F.lit(0)
    ).cast("long")
    # Non-null source key that sorts by source name, nulls last.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    key = F.xxhash64(F.lit(config.seed), "doc_id", "text")

    keyed_df = docs.select(
        source_key.alias("source"), key.alias("key"), size.alias("size")
    )
    sizes_df = materialize(
        keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    cutoffs_df = _cuts(sizes_df, _compute_budgets(sizes_df, config))

    source_col, key_col, size_col, cutoff_col = (temp_column_name() for _ in range(4))
    lookup_df = cutoffs_df.select(
        F.col("source").alias(source_col), F.struct("*").alias(cutoff_col)
    )
    df = docs.withColumns({source_col: source_key, key_col: key, size_col: size})
    df = join_lookup(df, lookup_df, [source_col], spread_by=[key_col])
    cutoff = F.col(cutoff_col)
    key = F.col(key_col)
    size = F.col(size_col)
    partial_epoch_words = (
        F.when(key < cutoff["last_key"], size)
        .when(
            key == cutoff["last_key"],
            F.call_function("div", cutoff["last_taken"] * size, cutoff["last_size"]),
        )
        .otherwise(0)
    )
    plan_columns = {
        "size": size,
        "source_size": cutoff["source_size"],
        "target": cutoff["target"],
    }
    plan_columns["taken"] = cutoff["epochs"] * size + partial_epoch_words
    return df.withColumns(plan_columns).drop(source_col, key_col, size_col, cutoff_col)


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with the columns of ``docs``, one row per document per epoch that includes it.

    Repeated documents keep their ``doc_id``. Each source's cutoff document is truncated after its last selected word.
    Documents with no words are dropped; see :func:`plan_mix` for other edge cases.
    """
    plan_df = plan_mix(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row")), config
    )
    exploded_df = plan_df.filter("taken > 0").withColumn(
        "words", F.expr("explode(sequence(taken, 1L, -size))")
    )
    segments = F.split(
        "text",
        F.lit(f"(?<={WORD_CHARACTER})(?!{WORD_CHARACTER})"),
        F.col("words").cast("int") + 1,
    )
    truncated_text = F.array_join(F.slice(segments, 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    return exploded_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _compute_budgets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target and budget, split into full ``epochs`` and a word remainder ``rest``."""
    sources_df = _with_weights(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight = _solve_words_per_weight(sources_df, max_words, config.total)
    target = F.when(
        F.col("weight") > 0, F.least(max_words, F.col("weight") * words_per_weight)
    ).otherwise(0.0)
    budget = F.least(F.round(target).cast("long"), F.floor(max_words))
    return sources_df.withColumns({"target": target, "budget": budget}).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )


def _with_weights(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    if callable(config.weights):
        sources_df = with_exclusive_prefix_sum(
            sources_df, [], ["source"], F.lit(1), "position"
        )
        weight = config.weights(F.col("position"))
    else:
        keys = F.lit(
            ["1" if name is None else f"0{name}" for name in config.weights]
        ).cast("array<string>")
        weight = F.map_from_arrays(
            keys, F.lit([float(value) for value in config.weights.values()])
        )[F.col("source")]
    return materialize(sources_df.withColumn("weight", weight.cast("double")))


def _solve_words_per_weight(
    sources_df: DataFrame, max_words: Column, total: float
) -> float:
    """Return the words per unit of weight at which the targets sum to the total, or infinity if it is unreachable.

    Uses water-filling: each iteration redistributes the excess from capped sources. The value only increases, so a
    capped source stays capped.
    """
    target_words = total * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weighted_df = sources_df.filter("weight > 0")
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = weighted_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if uncapped_weight is None:
            return float("inf")
        if num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = (target_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _cuts(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Join each budget with the key, size and words taken of its cutoff document, if it has one."""
    cumulative_df = with_exclusive_prefix_sum(
        sizes_df, ["source"], ["key"], F.col("size"), "before"
    )
    cutoff_docs_df = (
        join_lookup(
            cumulative_df,
            budgets_df.select("source", "rest"),
            ["source"],
            spread_by=["key"],
        )
        .filter("before < rest AND rest <= before + size")
        .selectExpr(
            "source",
            "key AS last_key",
            "size AS last_size",
            "rest - before AS last_taken",
        )
    )
    return materialize(budgets_df.join(cutoff_docs_df, "source", "left"))
