"""Pricing rules for annual tariff prices, bonus caps and target offer selection.

A bonus has two components, the new-customer bonus `nc` and the instant bonus `ib`, and both are
multiples of the rule's `abssteps`. Percentages are fractions of the annual price. Null limits
are ignored.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, least, lit, when

from bonusgrid.functions.money import at_least_zero, clamp, round_down, round_up
from bonusgrid.operators.relational import keep_first_with_ties
from bonusgrid.schemas import EXACT_MONEY, MONEY, MONEY_SUM


class MarginPolicy(StrEnum):
    """Controls which offers ranked below the best reachable one may be targeted to reduce cost."""

    # Offers whose bonus is at least the margin cap: spend the full margin with minimal overshoot.
    SPEND_MARGIN = "spend_margin"
    # Offers whose bonus is within the margin cap, so it pays back within the amortisation period.
    WITHIN_MARGIN = "within_margin"


def with_annual_price(df: DataFrame) -> DataFrame:
    """Add the tariff's exact annual `own_price` and `gross_margin` at the row's consumption."""

    def annual_amount(base_col: str, per_kwh_col: str) -> Column:
        return (col(base_col) + col("consumption") * col(per_kwh_col)).cast(EXACT_MONEY)

    return df.withColumns(
        {
            "own_price": annual_amount("basicrate", "kwhrate"),
            "gross_margin": annual_amount("basicrate_margin", "kwhrate_margin"),
        }
    )


def with_total_cap(df: DataFrame) -> DataFrame:
    """Add `total_cap`, the rule's limit on the sum of both bonus components."""
    pct_cap = col("own_price") * col("max_bonus_sum_percentage")
    return df.withColumn(
        "total_cap", _round_down_to_step(least(pct_cap, "max_bonus_sum_abs"))
    )


def with_new_customer_cap(df: DataFrame) -> DataFrame:
    """Add `nc_cap`. The absolute limit is not rounded, so it may not be a multiple of the step."""
    pct_cap = col("own_price") * col("max_bonus_nc_percentage")
    return df.withColumn(
        "nc_cap", least(_round_down_to_step(pct_cap), "max_bonus_nc_abs")
    )


def with_combined_cap(df: DataFrame) -> DataFrame:
    """Add `sum_cap`, the lesser of the total cap and the sum of the two component caps."""
    return df.withColumn(
        "sum_cap", least(col("nc_cap") + col("max_bonus_ib_abs"), "total_cap")
    )


def yearly_margin() -> Column:
    """Return the annual margin per customer after internal costs and commission."""
    return (
        col("gross_margin") - col("costmodelinternal_pa") - col("costmodelprovision_pa")
    )


def one_off_costs() -> Column:
    """Return the customer acquisition cost, excluding the bonus."""
    return col("costmodelinternal_oneoff") + col("costmodelprovision_oneoff")


def with_margin_cap(df: DataFrame) -> DataFrame:
    """Add `margin_cap`, the largest bonus recovered within `maxamortisation` (0 for null costs)."""
    net_margin = col("maxamortisation") * yearly_margin() - one_off_costs()
    return df.withColumn("margin_cap", _round_down_to_step(at_least_zero(net_margin)))


def with_caps(df: DataFrame) -> DataFrame:
    """Add all bonus caps. Requires the price, rule and cost columns."""
    return (
        df.transform(with_total_cap)
        .transform(with_new_customer_cap)
        .transform(with_combined_cap)
        .transform(with_margin_cap)
    )


def shortfall() -> Column:
    """Return how much the tariff price exceeds the offer price after the maximum allowed bonus."""
    return col("own_price") - col("sum_cap") - col("price_sum_net")


def is_reachable() -> Column:
    """Check whether an allowed bonus can match the offer's price."""
    return shortfall() <= 0


def is_allowed_rank() -> Column:
    """Check whether the rule's `highest_rank` allows targeting this offer."""
    return col("offer_rank") >= col("highest_rank")


def with_needed_bonus(df: DataFrame) -> DataFrame:
    """Add `needed`, the smallest bonus that matches or undercuts the offer's price."""
    price_gap = col("own_price") - col("price_sum_net")
    return df.withColumn("needed", _round_up_to_step(at_least_zero(price_gap)))


def with_bonus_split(df: DataFrame) -> DataFrame:
    """Split `needed` into `nc` and `ib`.

    The minimum instant bonus is allocated first, then the new-customer bonus up to its cap. The
    remainder goes to the instant bonus, even if that exceeds its maximum.
    """
    remainder = col("needed") - _round_up_to_step(col("min_bonus_ib_abs"))
    nc_df = df.withColumn("nc", clamp(remainder, lit(0), col("nc_cap")))
    return nc_df.withColumn(
        "ib", _round_up_to_step(col("needed") - col("nc")).cast(MONEY)
    )


def total_bonus() -> Column:
    """Return the sum of both bonus components."""
    return (col("nc") + col("ib")).cast(MONEY_SUM)


def covers_needed_bonus() -> Column:
    """Check whether `nc` and `ib` cover `needed`. Rules without a valid step fail this check."""
    return total_bonus() >= col("needed")


def rebalance(df: DataFrame) -> DataFrame:
    """Reduce `nc` by the amount `ib` was rounded up, so the components sum to `needed`."""
    return df.withColumn("nc", (col("needed") - col("ib")).cast(MONEY))


def is_alternative(policy: MarginPolicy) -> Column:
    """Check whether an offer may be targeted even when a better rank is reachable."""
    needed, cap = col("needed"), col("margin_cap")
    allowed = (
        needed <= cap
        if MarginPolicy(policy) is MarginPolicy.WITHIN_MARGIN
        else needed >= cap
    )
    return coalesce(allowed & (col("offer_rank") <= col("lowest_rank")), lit(False))


def shortlist(
    candidates: DataFrame, keys: Sequence[str], policy: MarginPolicy
) -> DataFrame:
    """Return each group's best-ranked candidates plus the alternatives allowed by `policy`."""
    best_ranked = keep_first_with_ties(candidates, keys, ["offer_rank"])
    return best_ranked.unionByName(candidates.filter(is_alternative(policy))).distinct()


def choose_targets(
    candidates: DataFrame, keys: Sequence[str], policy: MarginPolicy
) -> DataFrame:
    """Select each group's shortlisted offers by smallest bonus, then best rank, keeping ties.

    The shortlist is never materialised. A first window finds the best-ranked candidates and the
    alternatives with the smallest bonus, and a second window chooses between them. This scans the
    candidates once and retains only the top rows of each group.
    """
    criteria = when(is_alternative(policy), lit(["rank", "bonus"])).otherwise(
        lit(["rank"])
    )
    exploded = candidates.withColumn("_contest", explode(criteria))
    order_by = [when(col("_contest") == "bonus", col("needed")), "offer_rank"]
    top_rows = keep_first_with_ties(exploded, [*keys, "_contest"], order_by).drop(
        "_contest"
    )
    return keep_first_with_ties(top_rows, keys, ["needed", "offer_rank"]).distinct()


def _round_up_to_step(value: Column) -> Column:
    return round_up(value, col("abssteps"))


def _round_down_to_step(value: Column) -> Column:
    return round_down(value, col("abssteps"))
