"""The long funnel fact and the seven row sets it is made of.

Every row is (event dates, cohort dates, is_paid, unit, city, region,
product_stated, product, measure, value). Each source row, visitor group or
tour event yields one row per product, with the credited share of its
amount as ``value`` (see ``funnelkit.functions.allocation``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.config import DEFAULT_CONFIG, FunnelConfig
from funnelkit.functions.allocation import credit_sql, sql_str
from funnelkit.functions.calendar import cohort_calendar_sql, event_calendar_sql, utc_date
from funnelkit.functions.text import flag_equals, strip_word
from funnelkit.operators.deals import contract_value_expr, current_deals
from funnelkit.operators.geography import city_regions, locations, market_city_expr
from funnelkit.operators.joins import small_side
from funnelkit.operators.meetings import classify_meetings
from funnelkit.operators.visitors import busy_visitors, first_visits
from funnelkit.schemas import FACT_COLUMNS
from funnelkit.sources.tables import FunnelInputs


def _filled(c: str, config: FunnelConfig) -> Column:
    return F.coalesce(F.col(c), F.lit(config.unspecified))


def fact_rows(
    pre: DataFrame,
    measure: str,
    credits: Column | str,
    config: FunnelConfig,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Turns pre-fact rows into fact rows.

    ``pre`` has event_date, cohort_date, is_paid, unit, city, region and
    product_stated; ``credits`` is an array of (product, value) structs
    (a Column, or SQL text). The projection is one ``selectExpr``: the
    calendar columns, the fill of missing dimensions and the product
    fan-out (``inline``) compile into the same stage. ``carry`` names
    source columns kept after the fact columns (a partition key, say).
    """
    unspecified = sql_str(config.unspecified)
    if not isinstance(credits, str):
        pre = pre.withColumn("credits", credits)
        credits = "credits"
    cal = {**event_calendar_sql("event_date"), **cohort_calendar_sql("cohort_date")}
    exprs = [f"{v} AS {k}" for k, v in cal.items()]
    exprs += ["CAST(is_paid AS INT) AS is_paid"]
    exprs += [f"coalesce({c}, {unspecified}) AS {c}" for c in ("unit", "city", "region", "product_stated")]
    exprs += [f"{sql_str(measure)} AS measure", *carry, f"inline({credits})"]
    return pre.selectExpr(*exprs).select(*FACT_COLUMNS, *carry)


def _crm_label(config: FunnelConfig) -> Column:
    """CRM product with the brand word removed (null stays null)."""
    return strip_word("product", config.brand_word)


def spend_facts(spend: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Marketing spend: the three already-split amounts of every line, placed by market city."""
    regions = small_side(city_regions(geo).select("city", "region"))
    pre = (
        spend.select(
            F.col("campaign_date").alias("event_date"),
            F.col("campaign_date").alias("cohort_date"),
            F.lit(1).alias("is_paid"),
            F.lit(config.unspecified).alias("unit"),
            market_city_expr("market", config).alias("city"),
            F.col("product").alias("product_stated"),
            *[p.lower() for p in config.products],
        )
        .join(regions, "city", "left")
    )
    # Spend carries one amount column per product, named in lower case.
    amounts = {p: p.lower() for p in config.products}
    credits = "array(" + ", ".join(
        f"named_struct('product', {sql_str(p)}, 'value', CAST({amounts[p]} AS DECIMAL(24,6)))"
        for p in config.products
    ) + ")"
    return fact_rows(pre, "marketing_spend", credits, config)


# Columns that identify a visitor-day row for distinct counting.
VISIT_KEY = ("visitor_id", "visit_date", "unit", "city", "product", "is_paid")


def traffic_groups(web_visits: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct visitors per visit day, unit, city, region, stated product, paid flag and cohort.

    First dates are taken over all rows, before visits to unknown cities drop.
    """
    visits = web_visits.select(*VISIT_KEY)
    return traffic_groups_from(visits, first_visits(web_visits), geo)


def _once(visits: DataFrame, busy: Column) -> tuple[DataFrame, DataFrame]:
    """Distinct visits of usual visitors, each visitor's in one place, and those of ``busy`` ones, spread over all tasks."""
    return visits.where(~busy).repartition("visitor_id").distinct(), visits.where(busy).distinct()


def _busy(visits: DataFrame) -> Column:
    return F.col("visitor_id").isNull() | F.array_contains(busy_visitors(visits), F.col("visitor_id"))


def distinct_visits(web_visits: DataFrame, geo: DataFrame) -> DataFrame:
    """All distinct visits (``VISIT_KEY`` columns), those to unknown cities included.

    Visits to known cities are found as ``traffic_groups`` finds them, so a plan with both moves them once.
    """
    visits = web_visits.select(*VISIT_KEY)
    cities, busy = small_side(city_regions(geo).select("city").distinct()), _busy(visits)
    sides = [visits.join(cities, "city", how).select(*VISIT_KEY) for how in ("left_semi", "left_anti")]
    return reduce(DataFrame.unionAll, [part for side in sides for part in _once(side, busy)])


def traffic_groups_from(visits: DataFrame, cohorts: DataFrame, geo: DataFrame) -> DataFrame:
    """Traffic groups from visitor-day rows (``VISIT_KEY`` columns) and (visitor_id, cohort_date).

    Visits are shuffled once, by visitor: there they are de-duplicated and meet
    their first date. A crawler id can hold a tenth of all rows, so the rows of
    such ids (and of the null id) are de-duplicated by all columns instead and
    get their first date from a broadcast. Rows are then counted per group,
    which counts distinct visitors, a null id as one. Regions are joined to the counts.
    """
    regions = small_side(city_regions(geo).select("city", "region").distinct())
    cities = small_side(city_regions(geo).select("city").distinct())
    busy = _busy(visits)
    placed = visits.join(cities, "city", "left_semi").select(*VISIT_KEY)
    usual, crowded = _once(placed, busy)
    usual = usual.join(cohorts.where(~busy), "visitor_id")
    firsts = F.broadcast(cohorts.where(busy).withColumnRenamed("visitor_id", "busy_visitor"))
    crowded = crowded.join(firsts, F.col("visitor_id").eqNullSafe(F.col("busy_visitor")))
    keys = ("visit_date", "unit", "city", "product", "is_paid", "cohort_date")
    counts = usual.select(*keys).unionAll(crowded.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))
    return counts.join(regions, "city")


def traffic_groups_then_and_now(web_visits: DataFrame, geo: DataFrame, known: Column) -> DataFrame:
    """Traffic groups of all visits, and of those for which ``known`` holds, from moving each visit once.

    ``visits`` counts as in ``traffic_groups``, ``known_visits`` as if only known visits were given; one of them may be 0.
    ``counted_by`` gives the groups of either.
    """
    regions = small_side(city_regions(geo).select("city", "region").distinct())
    cities = small_side(city_regions(geo).select("city").distinct())
    visits = web_visits.select(*VISIT_KEY, known.alias("known"))
    busy = _busy(visits)
    placed = visits.join(cities, "city", "left_semi")
    once = lambda rows: rows.groupBy(*VISIT_KEY).agg(F.max("known").alias("known"))
    firsts = visits.groupBy("visitor_id").agg(F.min("visit_date").alias("now"), F.min(F.when(F.col("known"), F.col("visit_date"))).alias("then"))
    usual = once(placed.where(~busy).repartition("visitor_id")).join(firsts.where(~busy), "visitor_id")
    few = F.broadcast(firsts.where(busy).withColumnRenamed("visitor_id", "busy_visitor"))
    crowded = once(placed.where(busy)).join(few, F.col("visitor_id").eqNullSafe(F.col("busy_visitor")))
    # A first visit that became known late gives a visit two cohorts: one for each count.
    counted = F.expr("""inline(if(known AND then <> now,
        array(named_struct('cohort_date', now, 'one', 1, 'known_one', 0), named_struct('cohort_date', then, 'one', 0, 'known_one', 1)),
        array(named_struct('cohort_date', now, 'one', 1, 'known_one', int(known)))))""")
    keys = [k for k in VISIT_KEY if k != "visitor_id"]
    rows = usual.select(*keys, "known", "now", "then").unionAll(crowded.select(*keys, "known", "now", "then")).select(*keys, counted)
    counts = rows.groupBy(*keys, "cohort_date").agg(F.sum("one").alias("visits"), F.sum("known_one").alias("known_visits"))
    return counts.join(regions, "city")


def counted_by(groups: DataFrame, count: str) -> DataFrame:
    """The groups that hold visits by the column ``count``, with that number of visits."""
    return groups.where(F.col(count) > 0).withColumn("visits", F.col(count)).drop("known_visits")


def traffic_facts_from_groups(
    groups: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of traffic groups, credited by the strict exact policy."""
    pre = groups.select(
        F.col("visit_date").alias("event_date"),
        "cohort_date",
        "is_paid",
        _filled("unit", config).alias("unit"),
        "city",
        "region",
        _filled("product", config).alias("product_stated"),
        "visits",
        *carry,
    )
    credits = credit_sql("product_stated", "visits", "exact_strict", config)
    return fact_rows(pre, "web_traffic", credits, config, carry)


def traffic_facts(web_visits: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Web traffic: distinct visitors per group, credited by the strict exact policy."""
    return traffic_facts_from_groups(traffic_groups(web_visits, geo), config)


def _located(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Adds unit, city and region of the contact's location (left join; unknown stays null)."""
    sites = small_side(locations(geo))
    return df.join(sites, "location_id", "left")


def marketing_contacts(contacts: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return contacts.where(F.col("acquisition_channel") == config.marketing_channel)


def lead_facts(
    contacts: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Leads: one credit per marketing contact, placed by its location."""
    base = marketing_contacts(contacts, config).select(
        "location_id",
        F.col("create_date").alias("event_date"),
        F.col("create_date").alias("cohort_date"),
        flag_equals("digital_channel", config.paid_channel).alias("is_paid"),
        _crm_label(config).alias("label"),
        *carry,
    )
    pre = _located(base, geo).withColumn("product_stated", F.col("label"))
    credits = credit_sql("label", "1", "exact_fallback", config)
    return fact_rows(pre, "leads", credits, config, carry)


def _deal_pre(deals: DataFrame, event_col: str, config: FunnelConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    return deals.select(
        F.col(event_col).alias("event_date"),
        F.col("contact_create_date").alias("cohort_date"),
        flag_equals("digital_channel", config.paid_channel).alias("is_paid"),
        "unit",
        "city",
        "region",
        _crm_label(config).alias("label"),
        F.col("product").alias("raw_product"),
        "monthly_amount",
        "lease_term",
        *carry,
    ).withColumn("product_stated", F.col("label"))


def marketing_deals(current: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Marketing deals among current deal versions."""
    return current.where(F.col("acquisition_channel") == config.marketing_channel)


def won_deals(current: DataFrame, config: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    return marketing_deals(current, config).where(F.col("pipeline_stage") == config.won_stage)


def opportunity_facts(
    deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, current: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Opportunities: one credit per current marketing deal at any stage, dated by creation.

    ``current`` may pass the current deal versions when they are already
    computed (the fact build shares one aggregation between three row sets).
    """
    current = current_deals(deals) if current is None else current
    pre = _deal_pre(marketing_deals(current, config), "create_date", config, carry)
    credits = credit_sql("label", "1", "exact_fallback", config)
    return fact_rows(pre, "opptys", credits, config, carry)


def won_facts(
    deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, current: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Wins: one credit per current marketing deal at Closed Won, dated by close date."""
    current = current_deals(deals) if current is None else current
    pre = _deal_pre(won_deals(current, config), "close_date", config, carry)
    credits = credit_sql("label", "1", "exact_fallback", config)
    return fact_rows(pre, "won", credits, config, carry)


def revenue_facts(
    deals: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, current: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Deal revenue: contract value of won marketing deals, credited by product words."""
    current = current_deals(deals) if current is None else current
    pre = _deal_pre(won_deals(current, config), "close_date", config, carry).withColumn(
        "contract_value", contract_value_expr(config, product_col="raw_product")
    )
    credits = credit_sql("label", "contract_value", "contains_strict", config)
    return fact_rows(pre, "deal_revenue", credits, config, carry)


TOUR_CONTACT_COLUMNS = ("acquisition_channel", "digital_channel", "product", "location_id", "create_date")


def tours(
    meetings: DataFrame,
    engagement_contacts: DataFrame,
    contacts: DataFrame,
    engagements: DataFrame,
    config: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Tours of marketing contacts: latest start per (contact, engagement creation time)."""
    return classify_meetings(
        meetings, engagement_contacts, marketing_contacts(contacts, config), engagements, TOUR_CONTACT_COLUMNS, config
    ).where(F.col("meeting_type") == "Tour")


def _tour_rows(
    booked: DataFrame, geo: DataFrame, measure: str, at: str, config: FunnelConfig, carry: tuple[str, ...] = ()
) -> DataFrame:
    base = booked.select(
        "location_id",
        utc_date(at).alias("event_date"),
        F.col("create_date").alias("cohort_date"),
        flag_equals("digital_channel", config.paid_channel).alias("is_paid"),
        _crm_label(config).alias("label"),
        *carry,
    )
    pre = _located(base, geo).withColumn("product_stated", F.col("label"))
    return fact_rows(pre, measure, credit_sql("label", "1", "exact_fallback", config), config, carry)


def tour_facts_from_tours(
    booked: DataFrame, geo: DataFrame, config: FunnelConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()
) -> DataFrame:
    """A created and a scheduled event per tour, credited per product.

    The two events are two union branches over the same tour aggregation
    (Spark reuses its shuffle), each with a literal measure, so a report
    filtering on other measures prunes both branches at planning time.
    """
    scheduled = _tour_rows(booked, geo, "tour_scheduled", "tour_time", config, carry)
    created = _tour_rows(booked, geo, "tour_created", "created_at", config, carry)
    return scheduled.unionByName(created)


def tour_facts(
    meetings: DataFrame,
    engagement_contacts: DataFrame,
    contacts: DataFrame,
    engagements: DataFrame,
    geo: DataFrame,
    config: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Tours: per tour of a marketing contact, a created and a scheduled event, credited per product."""
    return tour_facts_from_tours(tours(meetings, engagement_contacts, contacts, engagements, config), geo, config)


def funnel_facts(
    inputs: FunnelInputs, config: FunnelConfig = DEFAULT_CONFIG, by_date: bool = False, traffic: DataFrame | None = None
) -> DataFrame:
    """The whole fact: union by name of the seven row sets, over all input with no date limit.

    With ``by_date`` each partition's rows of a measure come in order of event
    date. Source rows are sorted for it, before each becomes three wide rows.
    ``traffic`` may pass the traffic groups when they are already computed.
    """
    dated = (lambda df, column: df.sortWithinPartitions(column)) if by_date else (lambda df, column: df)
    current = current_deals(inputs.deals)
    booked = tours(inputs.meetings, inputs.engagement_contacts, inputs.contacts, inputs.engagements, config)
    traffic = traffic_groups(inputs.web_visits, inputs.geo) if traffic is None else traffic
    parts = [
        spend_facts(dated(inputs.spend, "campaign_date"), inputs.geo, config),
        traffic_facts_from_groups(dated(traffic, "visit_date"), config),
        lead_facts(dated(inputs.contacts, "create_date"), inputs.geo, config),
        opportunity_facts(inputs.deals, config, dated(current, "create_date")),
        _tour_rows(dated(booked, "tour_time"), inputs.geo, "tour_scheduled", "tour_time", config),
        _tour_rows(dated(booked, "created_at"), inputs.geo, "tour_created", "created_at", config),
        won_facts(inputs.deals, config, dated(current, "close_date")),
        revenue_facts(inputs.deals, config, dated(current, "close_date")),
    ]
    return reduce(DataFrame.unionByName, parts)
