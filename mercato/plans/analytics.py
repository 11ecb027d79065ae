"""Business analyses beyond the core indicators: seasonality, delivery by state, seller
behaviour, fulfilment stages, satisfaction and payments.

Same conventions as ``mercato.plans.kpis``: exact integer money, half-up rounding
after aggregating, and every fact reduced to one row per order (or per seller and
order) before it is joined, so no join multiplies rows.  Windows only run over
already-aggregated rows (months of a year, payment types of a state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import seconds_between, seconds_to_days
from mercato.functions.money import (
    cents,
    cents_to_money,
    percent,
    ratio_decimal,
    rounded_quotient,
)
from mercato.functions.text import null_if_token
from mercato.operators.cleaning import (
    QUALITY_FLAGS,
    add_quality_flags,
    geolocation_dedup,
    reviews_canonical,
    zip_as_number,
)
from mercato.plans.duckdb_sql import AMOUNT_CENTS as _AMOUNT
from mercato.plans.duckdb_sql import NULL_TOKENS_SQL
from mercato.plans.duckdb_sql import money as _sql_money
from mercato.plans.duckdb_sql import ratio as _sql_ratio
from mercato.plans.order_facts import (
    customer_states,
    delivery_facts,
    order_baskets,
    order_delivery,
    order_payment_totals,
    order_review_scores,
    with_amount,
)

# Complaint reasons and the lower-case keywords that reveal them in a review comment.
DISSATISFACTION_KEYWORDS = {
    "delay": ("atras", "prazo"),
    "not_received": ("não recebi", "não chegou"),
    "damaged": ("defeito", "quebrad"),
    "wrong_item": ("errado", "diferente", "não corresponde"),
    "refund": ("reembolso", "cobrado"),
}

LOW_SCORE = 2


def _unpivot(one_row: DataFrame, entries: list[tuple[str, list]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into rows: ``entries`` are (label, [Column, ...])."""
    structs = [F.struct(F.lit(label).alias(names[0]),
                        *[c.alias(n) for c, n in zip(cols, names[1:])])
               for label, cols in entries]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def quality_flag_summary(orders: DataFrame) -> DataFrame:
    """Orders carrying each quality flag and their share of all orders."""
    flagged = add_quality_flags(orders)
    counts = flagged.agg(F.count(F.lit(1)).alias("total"),
                         *[F.count_if(F.col(f)).alias(f) for f in QUALITY_FLAGS])
    entries = [(f, [F.col(f).cast("long"), percent(F.col(f), F.col("total"))])
               for f in QUALITY_FLAGS]
    return _unpivot(counts, entries, ["flag", "orders", "pct"])


def sales_seasonality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly revenue, its share of the year's revenue and its rank in the year."""
    ts = F.col("order_purchase_timestamp")
    months = (order_baskets(items)
              .join(orders.select("order_id", F.year(ts).cast("long").alias("year"),
                                  F.month(ts).cast("long").alias("month")), "order_id")
              .groupBy("year", "month").agg(F.sum("basket_cents").alias("cents")))
    year = Window.partitionBy("year")
    ranked = Window.partitionBy("year").orderBy(F.col("cents").desc_nulls_last())
    return (months
            .withColumn("year_cents", F.sum("cents").over(year))
            .select("year", "month",
                    cents_to_money(F.col("cents")).alias("revenue"),
                    percent(F.col("cents"), F.col("year_cents")).alias("year_share_pct"),
                    F.rank().over(ranked).cast("long").alias("rank_in_year"))
            .orderBy("year", "month"))


def late_rate_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with an estimate, late count, late % and mean lateness per state."""
    facts = (delivery_facts(orders, items).where(F.col("has_estimate"))
             .join(customer_states(customers), "customer_id"))
    late_days = F.when(F.col("is_late"), F.col("late_days"))
    late = F.sum(F.when(F.col("is_late"), 1).otherwise(0))
    return (facts.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 late.cast("long").alias("late_orders"),
                 percent(late, F.count(F.lit(1))).alias("late_pct"),
                 ratio_decimal(F.sum(late_days), F.count(late_days), 2, 10).alias("avg_late_days"))
            .orderBy("customer_state"))


def seller_responsiveness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: mean approval-to-carrier days and share of lines handed over late.

    Lines are first reduced to (seller, order) rows in the partitioning of the join on
    ``order_id``, so a seller holding a large share of all lines is summed per task
    before its single group is formed.
    """
    times = orders.select("order_id", "order_approved_at", "order_delivered_carrier_date")
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(
        times, "order_id", "left")
    carrier = F.col("order_delivered_carrier_date")
    per_order = (lines.groupBy("seller_id", "order_id")
                 .agg(F.count(F.when(carrier.isNotNull(), 1)).alias("handover"),
                      F.count_if(carrier > F.col("shipping_limit_date")).alias("late"),
                      F.first(seconds_between(F.col("order_approved_at"), carrier),
                              ignorenulls=True).alias("approval_s")))
    handover = F.sum("handover")
    late = F.sum("late")
    return (per_order.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 seconds_to_days(F.sum("approval_s") / F.count("approval_s"))
                 .alias("avg_approval_to_carrier_days"),
                 handover.cast("long").alias("handover_lines"),
                 late.cast("long").alias("late_handover_lines"),
                 percent(late, handover).alias("late_handover_pct")))


def fulfilment_stage_durations(orders: DataFrame) -> DataFrame:
    """Orders and mean days per fulfilment stage (three rows)."""
    stages = [
        ("purchase_to_approval", "order_purchase_timestamp", "order_approved_at"),
        ("approval_to_carrier", "order_approved_at", "order_delivered_carrier_date"),
        ("carrier_to_customer", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ]
    spans = orders.select(*[seconds_between(F.col(a), F.col(b)).alias(n) for n, a, b in stages])
    totals = spans.agg(*[F.count(n).alias(f"{n}_n") for n, _, _ in stages],
                       *[F.sum(n).alias(f"{n}_s") for n, _, _ in stages])
    entries = [(n, [F.col(f"{n}_n"),
                    seconds_to_days(F.col(f"{n}_s") / F.col(f"{n}_n"))])
               for n, _, _ in stages]
    return _unpivot(totals, entries, ["stage", "orders", "avg_days"])


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Canonical reviews per score, their share, and the overall mean score."""
    scored = reviews_canonical(reviews, columns=("review_score",)).where(
        F.col("review_score").isNotNull())
    per_score = scored.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    everything = Window.partitionBy()
    total = F.sum("reviews").over(everything)
    score_sum = F.sum(F.col("review_score") * F.col("reviews")).over(everything)
    return (per_score
            .withColumn("total", total).withColumn("score_sum", score_sum)
            .select("review_score", "reviews",
                    percent(F.col("reviews"), F.col("total")).alias("pct"),
                    ratio_decimal(F.col("score_sum"), F.col("total"), 2, 4).alias("mean_score"))
            .orderBy("review_score"))


def review_score_by_lateness(orders: DataFrame, items: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Orders and mean review score, late against on-time deliveries."""
    facts = delivery_facts(orders, items).where(F.col("has_estimate")).select("order_id", "is_late")
    scores = order_review_scores(reviews).select(
        "order_id", (F.col("score_sum") / F.col("score_count")).alias("order_score"))
    return (facts.join(scores, "order_id")
            .groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_score"))
            .orderBy("is_late"))


def review_score_by_category(items: DataFrame, products: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Mean score and share of low scores per category, once per (review, category)."""
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    order_categories = (items.select("order_id", "product_id").join(categories, "product_id")
                        .select("order_id", "category").distinct())
    canonical = reviews_canonical(reviews, columns=("order_id", "review_score"))
    pairs = (canonical.join(order_categories, "order_id")
             .select("category", "review_score"))
    low = F.count_if(F.col("review_score") <= LOW_SCORE)
    return (pairs.groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").alias("avg_score"),
                 percent(low, F.count(F.lit(1))).alias("low_score_pct"))
            .orderBy(F.col("category").asc_nulls_last()))


def dissatisfaction_reasons(reviews: DataFrame,
                            keywords: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Low-score canonical reviews per complaint reason found in their comments."""
    keywords = keywords or DISSATISFACTION_KEYWORDS
    low = reviews_canonical(reviews, columns=("review_score", "review_comment_title",
                                              "review_comment_message")).where(
        F.col("review_score") <= LOW_SCORE)
    text = F.lower(F.concat_ws(" ", null_if_token(F.col("review_comment_title")),
                               null_if_token(F.col("review_comment_message"))))
    texts = low.select(text.alias("text"))
    matches = {reason: _contains_any(F.col("text"), words) for reason, words in keywords.items()}
    counts = texts.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count_if(m).alias(r) for r, m in matches.items()])
    entries = [(r, [F.col(r).cast("long"), percent(F.col(r), F.col("total"))]) for r in keywords]
    return _unpivot(counts, entries, ["reason", "reviews", "pct"])


def _contains_any(text, words):
    condition = F.lit(False)
    for word in words:
        condition = condition | text.contains(word)
    return condition


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders, value and share of value per payment type (every row counts)."""
    per_type = (payments.groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.count_distinct("order_id").alias("orders"),
                     F.sum(cents(F.col("payment_value"))).alias("cents")))
    total = F.sum("cents").over(Window.partitionBy())
    return (per_type.withColumn("total", total)
            .select("payment_type", "payments", "orders",
                    cents_to_money(F.col("cents")).alias("value"),
                    percent(F.col("cents"), F.col("total")).alias("value_pct"))
            .orderBy(F.col("payment_type").asc_nulls_last()))


def payment_mix_by_state(payments: DataFrame, orders: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Payment mix within each customer state (share of the state's value)."""
    states = (orders.select("order_id", "customer_id")
              .join(customer_states(customers), "customer_id")
              .select("order_id", "customer_state"))
    per_type = (payments.select("order_id", "payment_type", "payment_value")
                .join(states, "order_id")
                .groupBy("customer_state", "payment_type")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.count_distinct("order_id").alias("orders"),
                     F.sum(cents(F.col("payment_value"))).alias("cents")))
    state_total = F.sum("cents").over(Window.partitionBy("customer_state"))
    return (per_type.withColumn("total", state_total)
            .select("customer_state", "payment_type", "payments", "orders",
                    cents_to_money(F.col("cents")).alias("value"),
                    percent(F.col("cents"), F.col("total")).alias("value_pct"))
            .orderBy("customer_state", "payment_type"))


def basket_by_installments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and mean basket per highest instalment count of the order's payments."""
    joined = order_baskets(items).join(
        order_payment_totals(payments).select("order_id", "max_installments"), "order_id")
    return (joined.groupBy("max_installments")
            .agg(F.count(F.lit(1)).alias("orders"),
                 cents_to_money(rounded_quotient(F.sum("basket_cents"),
                                                 F.count("basket_cents"), 0))
                 .alias("avg_basket"))
            .orderBy(F.col("max_installments").asc_nulls_last()))


def order_level_summary(orders: DataFrame, customers: DataFrame, items: DataFrame,
                        payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its lines, basket, payments, review score and delivery.

    Lines, payments and reviews are each aggregated per order first; all three come
    out hash-partitioned on ``order_id``, so their joins with the orders share it.
    """
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    base = (orders.join(customer_states(customers), "customer_id", "left")
            .select("order_id", "order_status", "customer_state",
                    F.datediff(F.to_date(delivered), F.to_date("order_purchase_timestamp"))
                    .cast("long").alias("delivery_days"),
                    (F.to_date(delivered) > F.to_date(estimated)).alias("is_late")))
    joined = (base
              .join(order_baskets(items), "order_id", "left")
              .join(order_payment_totals(payments).select("order_id", "paid_cents"),
                    "order_id", "left")
              .join(order_review_scores(reviews), "order_id", "left"))
    return joined.select(
        "order_id", "order_status", "customer_state",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("items"),
        cents_to_money(F.col("basket_cents")).alias("basket"),
        cents_to_money(F.col("paid_cents")).alias("paid"),
        (F.col("score_sum") / F.col("score_count")).alias("review_score"),
        "delivery_days", "is_late")


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, late share and mean review score."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    lateness = orders.select(
        "order_id",
        F.when(delivered.isNotNull() & estimated.isNotNull(),
               F.to_date(delivered) > F.to_date(estimated)).alias("is_late"))
    # Joined by order first, so that summing per seller and order needs no other shuffle.
    facts = ["is_late", "score_sum", "score_count"]
    joined = (with_amount(items).select("order_id", "seller_id", "amount_cents")
              .join(lateness, "order_id", "left")
              .join(order_review_scores(reviews), "order_id", "left")
              .groupBy("seller_id", "order_id", *facts)
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_cents").alias("cents")))
    timed = F.count("is_late")
    late = F.count_if(F.col("is_late"))
    score_count = F.sum("score_count")
    return (joined.groupBy("seller_id")
            .agg(F.sum("lines").cast("long").alias("items_sold"),
                 F.count(F.lit(1)).alias("orders"),
                 cents_to_money(F.sum("cents")).alias("revenue"),
                 percent(late, timed).alias("late_pct"),
                 F.when(score_count > 0, F.sum("score_sum") / score_count)
                 .alias("avg_review_score")))



def repeat_customer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: orders, repeat orders and their share.

    An order is a repeat order when the same person (``customer_unique_id``) placed an
    earlier one (earlier purchase time, ties broken by order id).  Each month's repeat
    orders are its orders less the first orders that fall in it, so orders are never
    joined back to their person: a very active person is combined per task instead of
    gathering in one join partition.  Orders whose customer record is absent are left out.
    """
    people = customers.select("customer_id", "customer_unique_id").distinct()
    ts = F.col("order_purchase_timestamp")
    placed = orders.select("order_id", "customer_id", ts).join(people, "customer_id")
    month_of = [F.year(ts).cast("long").alias("year"), F.month(ts).cast("long").alias("month")]
    per_month = placed.groupBy(*month_of).agg(F.count_distinct("order_id").alias("orders"))
    firsts = (placed.groupBy("customer_unique_id")
              .agg(F.min_by("order_id", F.struct(ts, F.col("order_id"))).alias("first_order"),
                   F.min(ts).alias("order_purchase_timestamp"))
              .groupBy(*month_of).agg(F.count_distinct("first_order").alias("firsts")))
    repeat = F.col("orders") - F.coalesce(F.col("firsts"), F.lit(0))
    return (per_month.join(firsts, ["year", "month"], "left")
            .select("year", "month", "orders", repeat.alias("repeat_orders"),
                    percent(repeat, F.col("orders")).alias("repeat_pct"))
            .orderBy("year", "month"))


def shipping_lanes(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Delivery performance per lane, from seller state to customer state.

    An order counts once per lane it uses (the distinct seller states of its lines).
    Per lane: orders, delivered orders (with lines, delivery and estimate), mean
    delivery days and late share, late meaning a later calendar day than estimated.
    """
    seller_states = sellers.select("seller_id", "seller_state").distinct()
    lanes = (items.select("order_id", "seller_id").distinct()
             .join(seller_states, "seller_id")
             .select("order_id", "seller_state").distinct())
    routed = lanes.join(order_delivery(orders), "order_id").join(
        customer_states(customers), "customer_id")
    timed = F.count("is_late")
    late = F.count_if(F.col("is_late"))
    return (routed.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 timed.alias("delivered_orders"),
                 ratio_decimal(F.sum("delivery_days"), F.count("delivery_days"), 2, 10)
                 .alias("avg_delivery_days"),
                 percent(late, timed).alias("late_pct"))
            .orderBy("seller_state", "customer_state"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per score of the canonical reviews: reviews, answered reviews and the mean days
    from creation to answer (fractional, unrounded)."""
    canonical = reviews_canonical(reviews, columns=("review_score", "review_creation_date",
                                                    "review_answer_timestamp"))
    seconds = seconds_between(F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return (canonical.withColumn("s", seconds)
            .groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("s").alias("answered"),
                 seconds_to_days(F.sum("s") / F.count("s")).alias("avg_response_days"))
            .orderBy(F.col("review_score").asc_nulls_last()))


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per untranslated category: lines, revenue, freight and freight's share of revenue.

    Freight counts only on lines with a price, as in the line amount; lines of unknown
    products drop out and a NULL category is a group.
    """
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    lines = with_amount(items).withColumn(
        "freight_cents", F.when(F.col("price").isNotNull(),
                                F.coalesce(cents(F.col("freight_value")), F.lit(0).cast("long"))))
    grouped = (lines.join(categories, "product_id")
               .groupBy("category")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("amount_cents").alias("amount"), F.sum("freight_cents").alias("freight")))
    return (grouped.select("category", "lines",
                           cents_to_money(F.col("amount")).alias("revenue"),
                           cents_to_money(F.col("freight")).alias("freight"),
                           percent(F.col("freight"), F.col("amount")).alias("freight_share_pct"))
            .orderBy(F.col("category").asc_nulls_last()))


def category_monthly_trend(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per untranslated category and purchase month, with the change against the
    category's previous calendar month (NULL when that month had no line)."""
    ts = F.col("order_purchase_timestamp")
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    months = orders.select("order_id", F.year(ts).cast("long").alias("year"),
                           F.month(ts).cast("long").alias("month"))
    per_month = (with_amount(items).select("order_id", "product_id", "amount_cents")
                 .join(categories, "product_id").join(months, "order_id")
                 .groupBy("category", "year", "month")
                 .agg(F.sum("amount_cents").alias("cents")))
    index = F.col("year") * 12 + F.col("month")
    ordered = Window.partitionBy("category").orderBy("year", "month")
    previous = F.when(F.lag(index).over(ordered) == index - 1, F.lag("cents").over(ordered))
    with_previous = per_month.withColumn("previous", previous)
    return (with_previous.select(
                "category", "year", "month",
                cents_to_money(F.col("cents")).alias("revenue"),
                cents_to_money(F.col("previous")).alias("previous_revenue"),
                ratio_decimal((F.col("cents") - F.col("previous")) * F.lit(100),
                              F.col("previous"), 2, 12).alias("change_pct"))
            .orderBy(F.col("category").asc_nulls_last(), "year", "month"))

# Upper bounds (grams, exclusive) of the product weight bands.
WEIGHT_BANDS_G = (500, 2000, 10000)

# Windows (days after a person's first purchase) for counting a second purchase.
RETENTION_DAYS = (30, 90, 180)


def late_delivery_by_seller_state(items: DataFrame, sellers: DataFrame,
                                  orders: DataFrame) -> DataFrame:
    """Per seller state: orders shipped from it, delivered orders with an estimate, late
    share and mean days late.  An order counts once per seller state among its lines."""
    seller_states = sellers.select("seller_id", "seller_state").distinct()
    sent = (items.select("order_id", "seller_id").distinct()
            .join(seller_states, "seller_id").select("order_id", "seller_state").distinct())
    joined = sent.join(order_delivery(orders), "order_id")
    timed = F.count("is_late")
    late = F.count_if(F.col("is_late"))
    late_days = F.when(F.col("is_late"), F.col("late_days"))
    return (joined.groupBy("seller_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 timed.alias("delivered_orders"), late.alias("late_orders"),
                 percent(late, timed).alias("late_pct"),
                 ratio_decimal(F.sum(late_days), F.count(late_days), 2, 10).alias("avg_late_days"))
            .orderBy("seller_state"))


def cohort_retention(orders: DataFrame, customers: DataFrame,
                     windows: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per month of a person's first purchase: people, and how many bought again within
    each window of days after that first purchase (with the share).

    Only a person's first two orders matter.  Each task drops the rest before the shuffle,
    so a very active person does not fill one partition.
    """
    people = customers.select("customer_id", "customer_unique_id").distinct()
    ts = F.col("order_purchase_timestamp")
    placed = orders.select("order_id", "customer_id", ts).join(people, "customer_id")
    in_order = Window.partitionBy("customer_unique_id").orderBy(ts, "order_id")
    first_two = placed.withColumn("turn", F.row_number().over(in_order)).where("turn <= 2")
    cohorts = first_two.groupBy("customer_unique_id").agg(
        F.min(ts).alias("first_ts"), F.max(F.when(F.col("turn") == 2, ts)).alias("second_ts")).select(
        F.year("first_ts").cast("long").alias("year"),
        F.month("first_ts").cast("long").alias("month"),
        seconds_between(F.col("first_ts"), F.col("second_ts")).alias("gap_s"))
    counts = []
    for days in windows:
        within = F.count_if(F.col("gap_s") <= F.lit(days * 86400))
        counts += [within.alias(f"repeat_{days}d"),
                   percent(within, F.count(F.lit(1))).alias(f"repeat_{days}d_pct")]
    return (cohorts.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("people"), *counts)
            .orderBy("year", "month"))


def freight_by_weight_band(items: DataFrame, products: DataFrame,
                           bands: tuple[int, ...] = WEIGHT_BANDS_G) -> DataFrame:
    """Per product weight band: lines, revenue, freight and freight's share of revenue.

    Bands are '<500g', '500-2000g', '2000-10000g' and '>=10000g' for the default bounds;
    products without a weight form 'unknown'; lines of unknown products drop out.
    """
    weight = F.col("product_weight_g")
    band = F.when(weight.isNull() | F.isnan(weight), F.lit("unknown"))
    lower = None
    for bound in bands:
        label = f"<{bound}g" if lower is None else f"{lower}-{bound}g"
        band = band.when(weight < F.lit(bound), F.lit(label))
        lower = bound
    band = band.otherwise(F.lit(f">={lower}g"))
    weights = products.select("product_id", band.alias("weight_band"))
    lines = with_amount(items).withColumn(
        "freight_cents", F.when(F.col("price").isNotNull(),
                                F.coalesce(cents(F.col("freight_value")), F.lit(0).cast("long"))))
    grouped = (lines.join(weights, "product_id").groupBy("weight_band")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_cents").alias("amount"),
                    F.sum("freight_cents").alias("freight")))
    return (grouped.select("weight_band", "lines",
                           cents_to_money(F.col("amount")).alias("revenue"),
                           cents_to_money(F.col("freight")).alias("freight"),
                           percent(F.col("freight"), F.col("amount")).alias("freight_share_pct"))
            .orderBy("weight_band"))

EARTH_RADIUS_KM = 6371.0


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix (as a number) over the deduplicated points.

    The hot zip codes are averaged by a partial aggregation inside each task."""
    points = geolocation_dedup(geolocation).where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    return points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def _haversine_km(lat1, lng1, lat2, lng2):
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                             customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per seller state and customer state: (order, seller) pairs whose two zip codes
    have coordinates, their mean great-circle distance in km (rounded to metres), and
    the mean delivery days of those pairs' delivered orders.

    Zip centroids are small (one row per zip) and joined by key, so adaptive execution
    may broadcast them from their measured size.
    """
    centroids = zip_centroids(geolocation)
    seller_at = (zip_as_number(sellers, "seller_zip_code_prefix")
                 .select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("zip"))
                 .join(centroids, "zip")
                 .select("seller_id", "seller_state", F.col("lat").alias("s_lat"),
                         F.col("lng").alias("s_lng")))
    customer_at = (zip_as_number(customers, "customer_zip_code_prefix")
                   .select("customer_id", "customer_state",
                           F.col("customer_zip_code_prefix").alias("zip")).distinct()
                   .join(centroids, "zip")
                   .select("customer_id", "customer_state", F.col("lat").alias("c_lat"),
                           F.col("lng").alias("c_lng")))
    spans = orders.select(
        "order_id", "customer_id",
        F.datediff(F.to_date("order_delivered_customer_date"),
                   F.to_date("order_purchase_timestamp")).cast("long").alias("days"))
    pairs = (items.select("order_id", "seller_id").distinct()
             .join(seller_at, "seller_id")
             .join(spans, "order_id")
             .join(customer_at, "customer_id")
             .withColumn("km", _haversine_km(F.col("s_lat"), F.col("s_lng"),
                                             F.col("c_lat"), F.col("c_lng"))))
    return (pairs.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.round(F.avg("km"), 3).alias("avg_distance_km"),
                 ratio_decimal(F.sum("days"), F.count("days"), 2, 10).alias("avg_delivery_days"))
            .orderBy("seller_state", "customer_state"))


def installment_interest(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per highest instalment count of an order: orders with lines and payments, orders
    that paid more than their basket, the share, and the mean extra paid (paid minus
    basket over orders with a basket, rounded half up to the cent).  Instalment interest
    shows up as payments above the basket."""
    paid = order_payment_totals(payments).select("order_id", "paid_cents", "max_installments")
    joined = order_baskets(items).join(paid, "order_id")
    extra = F.col("paid_cents") - F.col("basket_cents")
    more = F.count_if(extra > 0)
    return (joined.groupBy("max_installments")
            .agg(F.count(F.lit(1)).alias("orders"), more.alias("orders_paying_more"),
                 percent(more, F.count(F.lit(1))).alias("paying_more_pct"),
                 cents_to_money(rounded_quotient(F.sum(extra), F.count(extra), 0))
                 .alias("avg_extra_paid"))
            .orderBy(F.col("max_installments").asc_nulls_last()))


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Per order status: orders, share of all orders, and orders carrying at least one
    quality flag with their share within the status."""
    flagged = add_quality_flags(orders)
    any_flag = F.lit(False)
    for name in QUALITY_FLAGS:
        any_flag = any_flag | F.col(name)
    per_status = flagged.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(any_flag).alias("flagged_orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return (per_status.withColumn("total", total)
            .select("order_status", "orders", percent(F.col("orders"), F.col("total")).alias("pct"),
                    "flagged_orders",
                    percent(F.col("flagged_orders"), F.col("orders")).alias("flagged_pct"))
            .orderBy(F.col("order_status").asc_nulls_last()))


def delivery_time_percentiles(orders: DataFrame, items: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders with lines, and the exact median and 90th
    percentile of their delivery days (linear interpolation between ranks).

    Exact percentiles keep one count per distinct value; delivery spans take a few
    hundred values at most, so memory stays small even for a state with most orders.
    """
    facts = (delivery_facts(orders, items).select("customer_id", "delivery_days")
             .join(customer_states(customers), "customer_id"))
    return (facts.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.percentile(F.col("delivery_days"), F.lit(0.5)).alias("median_days"),
                 F.percentile(F.col("delivery_days"), F.lit(0.9)).alias("p90_days"))
            .orderBy("customer_state"))

# --- The same analyses stated in DuckDB SQL over the raw tables -------------------------

# Canonical review versions: latest creation date, undated first, ties to the last row.
CANONICAL_REVIEWS_SQL = f"""
canonical AS (
  SELECT review_id, order_id, review_score,
         CASE WHEN review_comment_title IN ({NULL_TOKENS_SQL}) THEN NULL
              ELSE review_comment_title END AS review_comment_title,
         CASE WHEN review_comment_message IN ({NULL_TOKENS_SQL}) THEN NULL
              ELSE review_comment_message END AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC, ingest_seq DESC) = 1
)"""

FLAGS_SQL = """
flags AS (
  SELECT coalesce(order_status = 'delivered' AND order_delivered_customer_date IS NULL, FALSE)
           AS qc_missing_delivered_customer_date,
         coalesce(order_status IN ('shipped', 'invoiced', 'delivered')
                  AND order_delivered_carrier_date IS NULL, FALSE) AS qc_missing_carrier_date,
         order_approved_at IS NULL AS qc_missing_approved_at,
         coalesce(order_approved_at < order_purchase_timestamp, FALSE)
           OR coalesce(order_delivered_carrier_date < order_purchase_timestamp, FALSE)
           OR coalesce(order_delivered_customer_date < order_purchase_timestamp, FALSE)
           OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, FALSE)
           OR coalesce(order_estimated_delivery_date < order_delivered_customer_date, FALSE)
           AS qc_temporal_inconsistency
  FROM market_orders
)"""

QUALITY_FLAG_SUMMARY_SQL = f"""
WITH {FLAGS_SQL.strip()},
totals AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE qc_missing_delivered_customer_date) AS a,
         count(*) FILTER (WHERE qc_missing_carrier_date) AS b,
         count(*) FILTER (WHERE qc_missing_approved_at) AS c,
         count(*) FILTER (WHERE qc_temporal_inconsistency) AS d
  FROM flags
)
SELECT 'qc_missing_delivered_customer_date' AS flag, a::BIGINT AS orders,
       {_sql_ratio("100 * a", "total", 2, 5)} AS pct FROM totals
UNION ALL
SELECT 'qc_missing_carrier_date', b::BIGINT, {_sql_ratio("100 * b", "total", 2, 5)} FROM totals
UNION ALL
SELECT 'qc_missing_approved_at', c::BIGINT, {_sql_ratio("100 * c", "total", 2, 5)} FROM totals
UNION ALL
SELECT 'qc_temporal_inconsistency', d::BIGINT, {_sql_ratio("100 * d", "total", 2, 5)} FROM totals
"""

SALES_SEASONALITY_SQL = f"""
WITH m AS (
  SELECT year(o.order_purchase_timestamp)::BIGINT AS year,
         month(o.order_purchase_timestamp)::BIGINT AS month,
         sum({_AMOUNT}) AS cents
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
  GROUP BY 1, 2
),
w AS (
  SELECT *, sum(cents) OVER (PARTITION BY year) AS year_cents,
         rank() OVER (PARTITION BY year ORDER BY cents DESC NULLS LAST) AS rnk
  FROM m
)
SELECT year, month, {_sql_money("cents")} AS revenue,
       {_sql_ratio("100 * cents", "year_cents", 2, 5)} AS year_share_pct,
       rnk::BIGINT AS rank_in_year
FROM w
ORDER BY 1, 2
"""

_DELIVERED_WITH_ESTIMATE_SQL = """
timed AS (
  SELECT o.order_id, o.customer_id,
         (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE)::BIGINT
           AS late_days
  FROM market_orders o
  WHERE o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
    AND o.order_id IN (SELECT order_id FROM order_items)
)"""

LATE_RATE_BY_STATE_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
{_DELIVERED_WITH_ESTIMATE_SQL.strip()}
SELECT c.customer_state,
       count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE late_days > 0)::BIGINT AS late_orders,
       {_sql_ratio("100 * count(*) FILTER (WHERE late_days > 0)", "count(*)", 2, 5)} AS late_pct,
       {_sql_ratio("sum(late_days) FILTER (WHERE late_days > 0)",
                   "count(*) FILTER (WHERE late_days > 0)", 2, 10)} AS avg_late_days
FROM timed JOIN c ON timed.customer_id = c.customer_id
GROUP BY 1
ORDER BY 1
"""

SELLER_RESPONSIVENESS_SQL = f"""
WITH l AS (
  SELECT i.seller_id, i.order_id, i.shipping_limit_date, o.order_approved_at,
         o.order_delivered_carrier_date
  FROM order_items i LEFT JOIN market_orders o ON i.order_id = o.order_id
),
so AS (
  SELECT DISTINCT seller_id, order_id,
         epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS s
  FROM l
),
a AS (
  SELECT seller_id, count(*)::BIGINT AS orders,
         (sum(s) / count(s) / 86400.0)::DOUBLE AS avg_approval_to_carrier_days
  FROM so GROUP BY 1
),
h AS (
  SELECT seller_id,
         count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS handover,
         count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late
  FROM l GROUP BY 1
)
SELECT a.seller_id, a.orders, a.avg_approval_to_carrier_days,
       h.handover::BIGINT AS handover_lines, h.late::BIGINT AS late_handover_lines,
       {_sql_ratio("100 * h.late", "h.handover", 2, 5)} AS late_handover_pct
FROM a JOIN h ON a.seller_id = h.seller_id
"""

FULFILMENT_STAGE_DURATIONS_SQL = """
WITH s AS (
  SELECT epoch(order_approved_at) - epoch(order_purchase_timestamp) AS a,
         epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS b,
         epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS c
  FROM market_orders
)
SELECT 'purchase_to_approval' AS stage, count(a)::BIGINT AS orders,
       (sum(a) / count(a) / 86400.0)::DOUBLE AS avg_days FROM s
UNION ALL
SELECT 'approval_to_carrier', count(b)::BIGINT, (sum(b) / count(b) / 86400.0)::DOUBLE FROM s
UNION ALL
SELECT 'carrier_to_customer', count(c)::BIGINT, (sum(c) / count(c) / 86400.0)::DOUBLE FROM s
"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH {CANONICAL_REVIEWS_SQL.strip()},
s AS (SELECT review_score, count(*) AS n FROM canonical
      WHERE review_score IS NOT NULL GROUP BY 1),
w AS (SELECT *, sum(n) OVER () AS total, sum(review_score * n) OVER () AS score_sum FROM s)
SELECT review_score, n::BIGINT AS reviews,
       {_sql_ratio("100 * n", "total", 2, 5)} AS pct,
       {_sql_ratio("score_sum", "total", 2, 4)} AS mean_score
FROM w
ORDER BY 1
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
WITH {CANONICAL_REVIEWS_SQL.strip()},
{_DELIVERED_WITH_ESTIMATE_SQL.strip()},
os AS (SELECT order_id, sum(review_score) / count(review_score) AS score
       FROM canonical WHERE review_score IS NOT NULL GROUP BY 1)
SELECT timed.late_days > 0 AS is_late, count(*)::BIGINT AS orders, avg(os.score)::DOUBLE AS avg_score
FROM timed JOIN os ON timed.order_id = os.order_id
GROUP BY 1
ORDER BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH {CANONICAL_REVIEWS_SQL.strip()},
oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
       FROM order_items i JOIN products p ON i.product_id = p.product_id),
pairs AS (SELECT DISTINCT c.review_id, oc.category, c.review_score
          FROM canonical c JOIN oc ON c.order_id = oc.order_id)
SELECT category, count(*)::BIGINT AS reviews, avg(review_score)::DOUBLE AS avg_score,
       {_sql_ratio("100 * count(*) FILTER (WHERE review_score <= 2)", "count(*)", 2, 5)}
         AS low_score_pct
FROM pairs
GROUP BY 1
ORDER BY 1 NULLS LAST
"""


def _reason_sql(reason: str, words: tuple[str, ...]) -> str:
    match = " OR ".join(f"contains(text, '{w}')" for w in words)
    count = f"count(*) FILTER (WHERE {match})"
    return (f"SELECT '{reason}' AS reason, {count}::BIGINT AS reviews, "
            f"{_sql_ratio('100 * ' + count, 'count(*)', 2, 5)} AS pct FROM low")


DISSATISFACTION_REASONS_SQL = f"""
WITH {CANONICAL_REVIEWS_SQL.strip()},
low AS (SELECT lower(concat_ws(' ', review_comment_title, review_comment_message)) AS text
        FROM canonical WHERE review_score <= 2)
""" + "\nUNION ALL\n".join(_reason_sql(r, w) for r, w in DISSATISFACTION_KEYWORDS.items())

PAYMENT_MIX_SQL = f"""
WITH p AS (
  SELECT payment_type, count(*) AS n, count(DISTINCT order_id) AS o,
         sum(round(payment_value * 100)::BIGINT) AS cents
  FROM order_payments GROUP BY 1
)
SELECT payment_type, n::BIGINT AS payments, o::BIGINT AS orders, {_sql_money("cents")} AS value,
       {_sql_ratio("100 * cents", "sum(cents) OVER ()", 2, 5)} AS value_pct
FROM p
ORDER BY 1 NULLS LAST
"""

PAYMENT_MIX_BY_STATE_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
s AS (SELECT o.order_id, c.customer_state FROM market_orders o
      JOIN c ON o.customer_id = c.customer_id),
p AS (
  SELECT s.customer_state, p.payment_type, count(*) AS n, count(DISTINCT p.order_id) AS o,
         sum(round(p.payment_value * 100)::BIGINT) AS cents
  FROM order_payments p JOIN s ON p.order_id = s.order_id
  GROUP BY 1, 2
)
SELECT customer_state, payment_type, n::BIGINT AS payments, o::BIGINT AS orders,
       {_sql_money("cents")} AS value,
       {_sql_ratio("100 * cents", "sum(cents) OVER (PARTITION BY customer_state)", 2, 5)}
         AS value_pct
FROM p
ORDER BY 1, 2
"""

BASKET_BY_INSTALLMENTS_SQL = f"""
WITH b AS (SELECT order_id, sum({_AMOUNT}) AS basket FROM order_items GROUP BY 1),
m AS (SELECT order_id, max(payment_installments) AS mi FROM order_payments GROUP BY 1)
SELECT m.mi::BIGINT AS max_installments, count(*)::BIGINT AS orders,
       {_sql_money(_sql_ratio("sum(b.basket)", "count(b.basket)", 0, 38))} AS avg_basket
FROM b JOIN m ON b.order_id = m.order_id
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

ORDER_LEVEL_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
b AS (SELECT order_id, count(*) AS lines, sum({_AMOUNT}) AS basket FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(round(payment_value * 100)::BIGINT) AS paid
      FROM order_payments GROUP BY 1),
{CANONICAL_REVIEWS_SQL.strip()},
rs AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sc
       FROM canonical WHERE review_score IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.order_status, c.customer_state,
       coalesce(b.lines, 0)::BIGINT AS items,
       {_sql_money("b.basket")} AS basket,
       {_sql_money("p.paid")} AS paid,
       (rs.ss / rs.sc)::DOUBLE AS review_score,
       (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE)::BIGINT
         AS delivery_days,
       o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late
FROM market_orders o
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN b ON o.order_id = b.order_id
LEFT JOIN p ON o.order_id = p.order_id
LEFT JOIN rs ON o.order_id = rs.order_id
"""

SELLER_SCORECARD_SQL = f"""
WITH so AS (SELECT seller_id, order_id, count(*) AS lines, sum({_AMOUNT}) AS cents
            FROM order_items GROUP BY 1, 2),
ol AS (SELECT order_id,
              CASE WHEN order_delivered_customer_date IS NOT NULL
                    AND order_estimated_delivery_date IS NOT NULL
                   THEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
              END AS is_late
       FROM market_orders),
{CANONICAL_REVIEWS_SQL.strip()},
rs AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sc
       FROM canonical WHERE review_score IS NOT NULL GROUP BY 1)
SELECT so.seller_id, sum(so.lines)::BIGINT AS items_sold, count(*)::BIGINT AS orders,
       {_sql_money("sum(so.cents)")} AS revenue,
       {_sql_ratio("100 * count(*) FILTER (WHERE ol.is_late)", "count(ol.is_late)", 2, 5)}
         AS late_pct,
       (CASE WHEN sum(rs.sc) > 0 THEN sum(rs.ss) / sum(rs.sc) END)::DOUBLE AS avg_review_score
FROM so
LEFT JOIN ol ON so.order_id = ol.order_id
LEFT JOIN rs ON so.order_id = rs.order_id
GROUP BY 1
"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH people AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
placed AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, p.customer_unique_id
  FROM market_orders o JOIN people p ON o.customer_id = p.customer_id
),
firsts AS (
  SELECT customer_unique_id, arg_min(order_id, (ts, order_id)) AS first_order
  FROM placed GROUP BY 1
),
marked AS (
  SELECT year(ts)::BIGINT AS year, month(ts)::BIGINT AS month, order_id,
         order_id <> first_order AS is_repeat
  FROM placed JOIN firsts USING (customer_unique_id)
)
SELECT year, month, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT order_id) FILTER (WHERE is_repeat)::BIGINT AS repeat_orders,
       {_sql_ratio("100 * count(DISTINCT order_id) FILTER (WHERE is_repeat)",
                   "count(DISTINCT order_id)", 2, 5)} AS repeat_pct
FROM marked
GROUP BY 1, 2
ORDER BY 1, 2
"""

SHIPPING_LANES_SQL = f"""
WITH lanes AS (
  SELECT DISTINCT i.order_id, s.seller_state
  FROM order_items i JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s
    ON i.seller_id = s.seller_id
),
c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
{_DELIVERED_WITH_ESTIMATE_SQL.strip()},
d AS (
  SELECT o.order_id,
         (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE)::BIGINT
           AS delivery_days,
         t.late_days > 0 AS is_late
  FROM market_orders o JOIN timed t ON o.order_id = t.order_id
)
SELECT l.seller_state, c.customer_state,
       count(DISTINCT l.order_id)::BIGINT AS orders,
       count(d.is_late)::BIGINT AS delivered_orders,
       {_sql_ratio("sum(d.delivery_days)", "count(d.delivery_days)", 2, 10)} AS avg_delivery_days,
       {_sql_ratio("100 * count(*) FILTER (WHERE d.is_late)", "count(d.is_late)", 2, 5)}
         AS late_pct
FROM lanes l
JOIN market_orders o ON l.order_id = o.order_id
JOIN c ON o.customer_id = c.customer_id
LEFT JOIN d ON l.order_id = d.order_id
GROUP BY 1, 2
ORDER BY 1, 2
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH {CANONICAL_REVIEWS_SQL.strip()},
t AS (SELECT review_score,
             epoch(review_answer_timestamp) - epoch(review_creation_date) AS s
      FROM canonical)
SELECT review_score, count(*)::BIGINT AS reviews, count(s)::BIGINT AS answered,
       (sum(s) / count(s) / 86400.0)::DOUBLE AS avg_response_days
FROM t
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH l AS (
  SELECT p.product_category_name AS category, {_AMOUNT} AS amount,
         CASE WHEN i.price IS NOT NULL
              THEN coalesce(round(i.freight_value * 100)::BIGINT, 0) END AS freight
  FROM order_items i JOIN products p ON i.product_id = p.product_id
)
SELECT category, count(*)::BIGINT AS lines, {_sql_money("sum(amount)")} AS revenue,
       {_sql_money("sum(freight)")} AS freight,
       {_sql_ratio("100 * sum(freight)", "sum(amount)", 2, 5)} AS freight_share_pct
FROM l
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

CATEGORY_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT p.product_category_name AS category,
         year(o.order_purchase_timestamp)::BIGINT AS year,
         month(o.order_purchase_timestamp)::BIGINT AS month,
         sum({_AMOUNT}) AS cents
  FROM order_items i
  JOIN products p ON i.product_id = p.product_id
  JOIN market_orders o ON i.order_id = o.order_id
  GROUP BY 1, 2, 3
),
w AS (
  SELECT *,
         CASE WHEN lag(year * 12 + month) OVER (PARTITION BY category ORDER BY year, month)
                   = year * 12 + month - 1
              THEN lag(cents) OVER (PARTITION BY category ORDER BY year, month) END AS previous
  FROM m
)
SELECT category, year, month, {_sql_money("cents")} AS revenue,
       {_sql_money("previous")} AS previous_revenue,
       {_sql_ratio("(cents - previous) * 100", "previous", 2, 12)} AS change_pct
FROM w
ORDER BY 1 NULLS LAST, 2, 3
"""

LATE_DELIVERY_BY_SELLER_STATE_SQL = f"""
WITH sent AS (
  SELECT DISTINCT i.order_id, s.seller_state
  FROM order_items i JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s
    ON i.seller_id = s.seller_id
),
{_DELIVERED_WITH_ESTIMATE_SQL.strip()},
f AS (SELECT order_id, late_days > 0 AS is_late, late_days FROM timed)
SELECT sent.seller_state, count(DISTINCT sent.order_id)::BIGINT AS orders,
       count(f.is_late)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.is_late)::BIGINT AS late_orders,
       {_sql_ratio("100 * count(*) FILTER (WHERE f.is_late)", "count(f.is_late)", 2, 5)}
         AS late_pct,
       {_sql_ratio("sum(f.late_days) FILTER (WHERE f.is_late)",
                   "count(*) FILTER (WHERE f.is_late)", 2, 10)} AS avg_late_days
FROM sent
JOIN market_orders o ON sent.order_id = o.order_id
LEFT JOIN f ON sent.order_id = f.order_id
GROUP BY 1
ORDER BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH people AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
placed AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, p.customer_unique_id
  FROM market_orders o JOIN people p ON o.customer_id = p.customer_id
),
firsts AS (
  SELECT customer_unique_id, arg_min(order_id, (ts, order_id)) AS first_order,
         min(ts) AS first_ts
  FROM placed GROUP BY 1
),
later AS (
  SELECT p.customer_unique_id, min(p.ts) AS second_ts
  FROM placed p JOIN firsts f USING (customer_unique_id)
  WHERE p.order_id <> f.first_order
  GROUP BY 1
),
c AS (
  SELECT year(f.first_ts)::BIGINT AS year, month(f.first_ts)::BIGINT AS month,
         epoch(l.second_ts) - epoch(f.first_ts) AS gap_s
  FROM firsts f LEFT JOIN later l USING (customer_unique_id)
)
SELECT year, month, count(*)::BIGINT AS people,
""" + ",\n".join(
    f"       count(*) FILTER (WHERE gap_s <= {d * 86400})::BIGINT AS repeat_{d}d,\n"
    f"       {_sql_ratio(f'100 * count(*) FILTER (WHERE gap_s <= {d * 86400})', 'count(*)', 2, 5)}"
    f" AS repeat_{d}d_pct" for d in RETENTION_DAYS) + """
FROM c
GROUP BY 1, 2
ORDER BY 1, 2
"""

FREIGHT_BY_WEIGHT_BAND_SQL = f"""
WITH w AS (
  SELECT product_id,
         CASE WHEN product_weight_g IS NULL OR isnan(product_weight_g) THEN 'unknown'
              WHEN product_weight_g < 500 THEN '<500g'
              WHEN product_weight_g < 2000 THEN '500-2000g'
              WHEN product_weight_g < 10000 THEN '2000-10000g'
              ELSE '>=10000g' END AS weight_band
  FROM products
),
l AS (
  SELECT w.weight_band, {_AMOUNT} AS amount,
         CASE WHEN i.price IS NOT NULL
              THEN coalesce(round(i.freight_value * 100)::BIGINT, 0) END AS freight
  FROM order_items i JOIN w ON i.product_id = w.product_id
)
SELECT weight_band, count(*)::BIGINT AS lines, {_sql_money("sum(amount)")} AS revenue,
       {_sql_money("sum(freight)")} AS freight,
       {_sql_ratio("100 * sum(freight)", "sum(amount)", 2, 5)} AS freight_share_pct
FROM l
GROUP BY 1
ORDER BY 1
"""

_ZIP_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN trim({c})::BIGINT END"

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH g AS (
  SELECT {_ZIP_SQL.format(c="geolocation_zip_code_prefix")} AS zip, *
  FROM geolocation
),
points AS (
  SELECT zip, geolocation_lat AS lat, geolocation_lng AS lng
  FROM g
  QUALIFY row_number() OVER (PARTITION BY zip, geolocation_city, geolocation_state
                             ORDER BY ingest_seq) = 1
),
centroids AS (
  SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM points
  WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1
),
s AS (
  SELECT seller_id, seller_state, c.lat AS s_lat, c.lng AS s_lng
  FROM sellers JOIN centroids c ON {_ZIP_SQL.format(c="seller_zip_code_prefix")} = c.zip
),
cu AS (
  SELECT DISTINCT customer_id, customer_state, c.lat AS c_lat, c.lng AS c_lng
  FROM customers JOIN centroids c ON {_ZIP_SQL.format(c="customer_zip_code_prefix")} = c.zip
),
pairs AS (
  SELECT s.seller_state, cu.customer_state,
         2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(
           pow(sin(radians(cu.c_lat - s.s_lat) / 2), 2)
           + cos(radians(s.s_lat)) * cos(radians(cu.c_lat))
             * pow(sin(radians(cu.c_lng - s.s_lng) / 2), 2)))) AS km,
         (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE)::BIGINT
           AS days
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
  JOIN s ON i.seller_id = s.seller_id
  JOIN market_orders o ON i.order_id = o.order_id
  JOIN cu ON o.customer_id = cu.customer_id
)
SELECT seller_state, customer_state, count(*)::BIGINT AS pairs,
       round(avg(km), 3)::DOUBLE AS avg_distance_km,
       {_sql_ratio("sum(days)", "count(days)", 2, 10)} AS avg_delivery_days
FROM pairs
GROUP BY 1, 2
ORDER BY 1, 2
"""

INSTALLMENT_INTEREST_SQL = f"""
WITH b AS (SELECT order_id, sum({_AMOUNT}) AS basket FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(round(payment_value * 100)::BIGINT) AS paid,
             max(payment_installments) AS mi
      FROM order_payments GROUP BY 1),
j AS (SELECT p.mi, p.paid - b.basket AS extra FROM b JOIN p ON b.order_id = p.order_id)
SELECT mi::BIGINT AS max_installments, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE extra > 0)::BIGINT AS orders_paying_more,
       {_sql_ratio("100 * count(*) FILTER (WHERE extra > 0)", "count(*)", 2, 5)}
         AS paying_more_pct,
       {_sql_money(_sql_ratio("sum(extra)", "count(extra)", 0, 38))} AS avg_extra_paid
FROM j
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

ORDER_STATUS_MIX_SQL = f"""
WITH {FLAGS_SQL.strip().replace("SELECT coalesce(", "SELECT order_status, coalesce(", 1)},
s AS (
  SELECT order_status, count(*) AS n,
         count(*) FILTER (WHERE qc_missing_delivered_customer_date OR qc_missing_carrier_date
                          OR qc_missing_approved_at OR qc_temporal_inconsistency) AS f
  FROM flags GROUP BY 1
)
SELECT order_status, n::BIGINT AS orders,
       {_sql_ratio("100 * n", "sum(n) OVER ()", 2, 5)} AS pct,
       f::BIGINT AS flagged_orders,
       {_sql_ratio("100 * f", "n", 2, 5)} AS flagged_pct
FROM s
ORDER BY 1 NULLS LAST
"""

DELIVERY_TIME_PERCENTILES_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
d AS (
  SELECT o.customer_id,
         (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE)::BIGINT
           AS delivery_days
  FROM market_orders o
  WHERE o.order_delivered_customer_date IS NOT NULL
    AND o.order_id IN (SELECT order_id FROM order_items)
)
SELECT c.customer_state, count(*)::BIGINT AS orders,
       quantile_cont(d.delivery_days, 0.5)::DOUBLE AS median_days,
       quantile_cont(d.delivery_days, 0.9)::DOUBLE AS p90_days
FROM d JOIN c ON d.customer_id = c.customer_id
GROUP BY 1
ORDER BY 1
"""
