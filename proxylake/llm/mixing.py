"""Source mixing: resample whole documents to match target source weights.

A source's target gives each of its documents the same fractional number of copies. Rounding these
independently would add sampling error to the total, so they are rounded with the pivotal method (Deville
and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998): expected
words are randomly transferred between two documents until one is fully selected or rejected. This preserves
each document's expectation and the pair's sum. The undecided document is paired with the next, and each
group's last undecided document moves up a reduction tree, so a task processes only small groups of a source.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from proxylake.llm.columns import word_count
from proxylake.llm.joins import join_findings
from proxylake.llm.running_totals import with_prefix_sums
from proxylake.llm.tables import (
    ScratchSpace,
    materialize,
    read_corpus,
    unnest_row,
    nest_row,
)
from proxylake.operators.joins import join_groups, skew_aware_left_join

DEFAULT_WEIGHT_CYCLE = (5, 2, 1)
DEFAULT_BUDGET_RATIO = 1.5
MAX_COPIES = 2
# Mean number of documents per node of the reduction tree.
FAN_IN = 128

SAMPLING_KEYS = ("source", "doc_id")
# Sum weights as decimals so that the totals do not depend on how the sources are partitioned.
WEIGHT_DECIMAL_TYPE = "decimal(36, 16)"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = DEFAULT_WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    ranked = with_prefix_sums(
        docs.select("source").distinct(), [asc_nulls_last("source")], place=lit(1)
    )
    cycle_index = (col("place") % len(cycle)).cast("int")
    return ranked.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to a table with one ``source_size`` and ``weight`` per source.

    Uses water-filling: sources get the same number of words per unit weight, up to their capacity. Saturated
    sources form a prefix in ascending order of capacity per weight, so the fill level is the maximum over all
    such prefixes. No single task processes all sources, so this scales to one source per host in a web crawl.
    """
    weight = greatest(col("weight").cast(WEIGHT_DECIMAL_TYPE), lit(0))
    capacity = when(weight > 0, col("source_size") * max_copies).otherwise(0)
    sort_order = [try_divide(capacity, weight.cast("double")).desc(), asc("source")]
    ordered = with_prefix_sums(
        sources, sort_order, more_room=capacity, more_weight=weight
    )
    n_words, total_capacity = (
        total or 0
        for total in ordered.agg(F.sum("source_size"), F.sum(capacity)).first()
    )
    remaining_words = lit(float(budget * n_words)) - (
        lit(total_capacity) - col("more_room") - capacity
    )
    remaining_weight = (col("more_weight") + weight).cast("double")
    fill_level = (
        ordered.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight.cast("double") * fill_level)
    )


def _pivotal_sample(seed: int, level: int) -> Column:
    """Reduce a node's candidates (``entrants``) to the selected ids (``winners``) and one undecided ``survivor``.

    A candidate's ``stake`` is its expected extra word count: its ``size`` times its probability of an extra copy.
    """

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pending = acc["survivor"]
        total_mass = pending["stake"] + candidate["stake"]
        min_mass = greatest(total_mass - candidate["size"], lit(0.0))
        max_mass = least(total_mass, pending["size"])
        uniform_draw = (
            xxhash64(
                lit(seed), lit(level), "source", pending["doc_id"], candidate["doc_id"]
            )
            / 2.0**64
            + 0.5
        )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            is_selected = total_mass >= recipient["size"]
            selected_ids = when(
                is_selected, concat(acc["winners"], array(recipient["doc_id"]))
            )
            next_pending = when(
                is_selected, donor.withField("stake", total_mass - recipient["size"])
            )
            return struct(
                selected_ids.otherwise(acc["winners"]).alias("winners"),
                next_pending.otherwise(recipient.withField("stake", total_mass)).alias(
                    "survivor"
                ),
            )

        pending_is_recipient = (
            uniform_draw * (max_mass - min_mass) < pending["stake"] - min_mass
        )
        return when(pending_is_recipient, transfer_mass(pending, candidate)).otherwise(
            transfer_mass(candidate, pending)
        )

    candidates = col("entrants")
    initial = struct(
        F.slice(candidates["doc_id"], 1, 0).alias("winners"),
        candidates[0].alias("survivor"),
    )
    return aggregate(F.slice(candidates, 2, size(candidates)), initial, pivot_step)


def _select_extra_copies(
    candidates: DataFrame,
    max_source_docs: int,
    seed: int,
    fan_in: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Select the documents that get an extra copy. Each source's last undecided document is rounded half up."""
    level, selected_dfs = 0, []
    while fan_in**level < max_source_docs:
        level += 1
        n_nodes = ceil(col("count") / fan_in**level)
        node_id = pmod(xxhash64(lit(seed), lit(-level), "doc_id"), n_nodes).alias(
            "node"
        )
        # Process long documents first so that a short one is more likely left undecided, reducing rounding error.
        longest_first = sort_array(
            collect_list(struct("size", "doc_id", "stake")), asc=False
        )
        groups = candidates.groupBy("source", "count", node_id).agg(
            longest_first.alias("entrants")
        )
        sampled = scratch.materialize(
            groups.select(
                "source", "count", _pivotal_sample(seed, level).alias("contest")
            )
        )
        selected_dfs.append(
            sampled.select("source", explode("contest.winners").alias("doc_id"))
        )
        candidates = sampled.select("source", "count", "contest.survivor.*")
    return reduce(
        DataFrame.union,
        selected_dfs,
        candidates.filter("2 * stake >= size").select(*SAMPLING_KEYS),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = DEFAULT_BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and integer ``copies`` for each row.

    Sizes are word counts. ``budget`` times the total word count is allocated to sources by their ``weights``.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. A source's
    sampled word count is within half a document of its target. The result depends only on the rows and ``seed``.

    A null source is treated as a regular source. Sources without a positive weight, and null or empty texts,
    get no copies. Weights have 16 decimal places, and duplicate weight entries are summed. Rows with the same
    source and id, including nulls, are sampled together and get the same number of copies. Other columns
    are ignored, and empty input produces empty output.
    """
    doc_sizes = materialize(
        docs.select(*SAMPLING_KEYS, word_count("text").alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(
        count("*").alias("count"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast(WEIGHT_DECIMAL_TYPE)).alias("weight")
    )
    targets = compute_source_targets(
        materialize(join_groups(source_totals, source_weights, ["source"], "left")),
        budget,
        max_copies,
    )
    sample_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    doc_rates = skew_aware_left_join(doc_sizes, targets, "source").withColumn(
        "rate", sample_rate
    )

    fractional_docs = (
        doc_rates.filter("rate % 1 > 0")
        .groupBy(*SAMPLING_KEYS, "count", "rate")
        .agg(F.sum("size").alias("size"))
    )
    candidates = fractional_docs.withColumn("stake", col("size") * (col("rate") % 1))
    max_source_docs = targets.agg(F.max("count")).first()[0] or 0
    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        extra_copies = materialize(
            _select_extra_copies(
                candidates, max_source_docs, seed, fan_in, scratch
            ).withColumn("extra", lit(1))
        )
    copies = floor("rate") + coalesce("extra", lit(0))
    plan = join_groups(doc_rates, extra_copies, SAMPLING_KEYS, "left")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, adding or overwriting a 1-based ``copy`` column."""
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*SAMPLING_KEYS)
        .agg(F.max("copies").alias("copies"))
    )
    selected_docs = join_findings(
        nest_row(docs, *SAMPLING_KEYS), materialize(copy_counts), SAMPLING_KEYS
    )
    return unnest_row(
        selected_docs, copy=explode(sequence(lit(1), col("copies").cast("int")))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled (``taken``) per document for a mix of 150% of the corpus, weighted 5, 2, 1, ..."""
    docs = read_corpus(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
