"""Association analysis between churn and customer attributes, services and service bundles.

Both reports take one row per customer, with a `churn_flag` and the columns to analyze.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    shiftleft,
    size,
    when,
    zeroifnull,
)

from churnhouse.functions.ratios import percent
from churnhouse.operators.joins import lookup_join
from churnhouse.scratch import checkpoint, materialize

_COLUMNS_PER_PASS = 4
# Twelve services at 5% minimum support fit in one word. Lower support or more services may need several.
_WORD_BITS = 63


def compute_association_strength(
    customers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return Pearson's `chi_square` and `cramers_v` between churn and each feature. Null is treated as a category."""
    features_df = customers.selectExpr(
        "churn_flag", *(f"string({name}) AS {name}" for name in features)
    )
    category_counts = checkpoint(
        features_df.unpivot("churn_flag", list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(count("*").alias("size"), F.sum("churn_flag").alias("churned"))
    )
    # Safe to broadcast: one row per feature.
    overall_rates = category_counts.groupBy("feature").agg(
        expr("sum(churned) / sum(size) AS rate")
    )
    # A category's churned and retained cells deviate equally from their expected counts, so one term covers both.
    chi_square_term = expr(
        "try_divide(pow(churned - size * rate, 2), size * rate * (1 - rate))"
    )
    return (
        category_counts.join(broadcast(overall_rates), "feature")
        .groupBy("feature")
        .agg(
            F.sum("size").alias("customers"),
            count("*").alias("categories"),
            zeroifnull(when(count("*") > 1, F.sum(chi_square_term))).alias(
                "chi_square"
            ),
        )
        .withColumn("cramers_v", expr("sqrt(chi_square / customers)"))
    )


def find_frequent_bundles(
    customers: DataFrame,
    services: Sequence[str],
    min_support: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return every `column=value` itemset shared by at least `min_support` of customers, with its churn rate.

    Each customer's frequent items are bit-packed into a few integers, and identical rows are aggregated. Each pass
    handles a few columns, exploding every row into candidates with and without each item, then re-aggregating.
    Candidates with an infrequent prefix are pruned, since no superset can be frequent (the Apriori property). The
    cost therefore scales with the number of frequent itemsets rather than the number of all subsets.
    """
    baskets = checkpoint(
        customers.groupBy(*services).agg(
            count("*").alias("customers"), F.sum("churn_flag").alias("churned")
        )
    )
    is_frequent = col("customers") >= math.ceil(
        min_support * (baskets.agg(F.sum("customers")).first()[0] or 0)
    )
    count_aggs = [F.sum(name).alias(name) for name in ("customers", "churned")]
    items = baskets.unpivot(
        ["customers", "churned"], list(services), "service", "value"
    ).filter("value != ''")
    # Safe to collect: at most 1 / `min_support` values per column can be frequent.
    fields = _allocate_bit_fields(
        items.groupBy("service", "value").agg(*count_aggs).filter(is_frequent).collect()
    )

    words = sorted({field.word for field in fields})
    packed_cols = {
        word: sum(field.encode() for field in fields if field.word == word)
        for word in words
    }
    candidates = baskets.withColumns(packed_cols)
    prefix_masks = dict.fromkeys(words, 0)
    for start in range(0, len(fields), _COLUMNS_PER_PASS):
        if start:
            prefix_cols = {
                f"{word}_so_far": expr(f"{word} & {mask}")
                for word, mask in prefix_masks.items()
            }
            candidates = checkpoint(candidates).withColumns(prefix_cols)
            frequent_prefixes = (
                candidates.groupBy(*prefix_cols)
                .agg(*count_aggs)
                .filter(is_frequent)
                .selectExpr(*prefix_cols, "true AS is_common")
            )
            candidates = lookup_join(
                candidates,
                materialize(frequent_prefixes),
                list(prefix_cols),
                spread_by=words,
            ).filter("is_common")
        for field in fields[start : start + _COLUMNS_PER_PASS]:
            word, mask = field.word, field.mask
            variants = f"IF({word} & {mask} = 0, array({word}), array({word}, {word} & {~mask}))"
            candidates = candidates.withColumn(word, explode(expr(variants)))
            prefix_masks[word] |= mask
        candidates = candidates.groupBy(*words).agg(*count_aggs)

    itemset = array_compact(
        array(*(field.decode() for field in fields)).cast("array<string>")
    )
    return candidates.filter(is_frequent & (size(itemset) > 0)).select(
        array_join(itemset, ";").alias("bundle"),
        size(itemset).alias("items"),
        "customers",
        "churned",
        percent(col("churned"), col("customers")).alias("churn_rate_pct"),
    )


@dataclass(frozen=True)
class _BitField:
    """A bit field in the packed column `word` holding a 1-based index into a service's frequent values (0 for none)."""

    service: str
    values: list[str]
    word: str
    shift: int

    @property
    def mask(self) -> int:
        return (2 ** len(self.values).bit_length() - 1) << self.shift

    def encode(self) -> Column:
        return shiftleft(
            zeroifnull(array_position(lit(self.values), col(self.service))), self.shift
        )

    def decode(self) -> Column:
        items = lit([f"{self.service}={value}" for value in self.values])
        return get(
            items, expr(f"int(shiftright({self.word} & {self.mask}, {self.shift})) - 1")
        )


def _allocate_bit_fields(frequent_items: list[Row]) -> list[_BitField]:
    """Allocate one bit field per service, in alphabetical order."""
    fields: list[_BitField] = []
    word_index = used_bits = 0
    for service, items in groupby(
        sorted(frequent_items), key=lambda item: item.service
    ):
        values = [item.value for item in items]
        if used_bits + len(values).bit_length() > _WORD_BITS:
            word_index, used_bits = word_index + 1, 0
        fields.append(_BitField(service, values, f"_word_{word_index}", used_bits))
        used_bits = fields[-1].mask.bit_length()
    return fields
