"""Classify URLs against host and path rules with a sort-merge range join, in pure Spark SQL.

With its labels reversed, a host has each of its parent domains as a prefix, so each rule is an interval of sorted
keys. The URLs and interval endpoints are sorted together. A sweep line pushes a rule onto a stack at the start of
its interval and pops it at the end, so the stack at each URL holds its matching rules. The first sweep finds the
rule domains that match a host, and the second finds the matching path rules within each domain. The rules are never
broadcast, so the rule table can be as large as the URL table.
"""

from itertools import accumulate
from operator import xor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    getbit,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    right,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
)

from sprintlake.llm.documents import lower_ascii
from sprintlake.llm.runtime import finish_step

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This character cannot appear in a host, so it delimits the host within a key.
_HOST_TERMINATOR = "?"
# This byte never appears in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matching ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to the blocking
    rule. If no rule matches, the verdict is ``default``. Hosts are normalized only by lowercasing A to Z.
    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages are preserved, and other columns
    are ignored. A null rule path matches every path; rules without a host or a recognized verdict are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", lower_ascii(host).alias("host"), path.alias("path")
    )
    urls = finish_step(parsed.withColumn("row_no", monotonically_increasing_id()))
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _reverse_host(lower_ascii(col("host"))).alias("domain"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )

    domain_matches = _with_matching_prefixes(
        urls, _reverse_host(col("host")), valid_rules.select("domain", length("domain"))
    )
    url_domains = domain_matches.select(
        *urls.columns, explode_outer("stack").alias("domain_length")
    )
    key = concat(
        left(_reverse_host(col("host")), coalesce("domain_length", lit(0))),
        lit(_HOST_TERMINATOR),
        "path",
    )
    # A stack frame encodes the rule's path length and, in its lowest bit, whether the rule blocks.
    frame = 2 * length("path") + (col("verdict") == BLOCK).cast("int")
    rule_matches = _with_matching_prefixes(
        url_domains,
        key,
        valid_rules.select(concat("domain", lit(_HOST_TERMINATOR), "path"), frame),
    )

    top_frame = array_max("stack")
    rule = concat(
        right("host", col("domain_length") - 1), left("path", shiftright(top_frame, 1))
    )
    verdict = when(top_frame % 2 == 1, BLOCK).otherwise(ALLOW).alias("verdict")
    precedence = when(
        top_frame.isNotNull(),
        struct(length(rule), "domain_length", verdict, rule.alias("rule")),
    )
    best_matches = rule_matches.groupBy(*urls.columns).agg(
        F.max(precedence).alias("best")
    )
    return best_matches.select(
        "page_id", "host", "path", "best.rule", "best.verdict"
    ).fillna({"verdict": default})


def _reverse_host(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``; the last dot keeps ``example`` from enclosing ``examples``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _with_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Add a ``stack`` column with the frames of all prefixes that match each row's key, shortest prefix first.

    ``prefixes`` has two columns: a prefix and its frame, a small integer that increases with nesting. The stack can
    therefore be stored as a bitmask with one bit per distinct frame. Push and pop both toggle a bit, so the sweep is
    a running XOR. Each range partition of the sorted events is swept independently, starting from the intervals left
    open by the preceding partitions.
    """
    prefixes = prefixes.toDF("prefix", "frame").distinct()
    frames = sorted(row.frame for row in prefixes.select("frame").distinct().collect())
    frames_col = lit(frames).cast("array<int>")
    word_indices = range(len(frames) // 64 + 1)
    start = col("prefix").cast("binary")
    endpoints = prefixes.select(
        explode(array(start, concat(start, lit(_UPPER_BOUND_SENTINEL)))).alias("at"),
        (array_position(frames_col, col("frame")) - 1).cast("int").alias("level"),
    )
    # Endpoints have a null row_no, so they sort first among equal keys. row_no also spreads hot keys across partitions.
    sort_cols = ["at", "row_no"]
    events = df.withColumn("at", key.cast("binary")).unionByName(
        endpoints, allowMissingColumns=True
    )
    partitioned = finish_step(
        events.repartitionByRange(*sort_cols).withColumn("slice", spark_partition_id())
    )

    xor_aggs = [
        bit_xor(expr(f"if(level div 64 = {word_idx}, shiftleft(1L, level), 0L)"))
        for word_idx in word_indices
    ]
    partition_masks = {
        partition_id: masks
        for partition_id, *masks in partitioned.groupBy("slice")
        .agg(*xor_aggs)
        .collect()
    }
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    masks = []
    for word_idx in word_indices:
        deltas = (
            (
                partition_masks[partition_id][word_idx]
                if partition_id in partition_masks
                else 0
            )
            for partition_id in range(max(partition_masks, default=0))
        )
        initial_mask = expr(
            f"array({', '.join(f'{mask}L' for mask in accumulate(deltas, xor, initial=0))})[slice]"
        )
        masks.append(xor_aggs[word_idx].over(running_window).bitwiseXOR(initial_mask))
    with_masks = partitioned.withColumn("masks", array(*masks)).filter(
        col("row_no").isNotNull()
    )
    stack = F.filter(
        frames_col,
        lambda _, level: getbit(get("masks", shiftright(level, 6)), level % 64) == 1,
    )
    return with_masks.select(*df.columns, stack.alias("stack"))
