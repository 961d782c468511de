"""Rules over an invoice's distribution lines.

Lines are first made distinct over their business columns (audit columns
ignored) and grouped by invoice and run.  Within a group, lines are ordered by
line number (NULL last) and then by the other line columns in table order.
The source walks that order row by row; here the lines are sorted once, in
ranges, and carry their position as a number.  Each rule is restated so that it
runs as partial aggregates and joins over positions:

* the company reference is the ``min`` of an ordered struct over lines that
  carry both org id and company code;
* a line takes its discount when it is the first of its line number, unless
  that number is 0 and the group's smallest (the walk starts from 0);
* the last line with some property is the ``max`` of an ordered struct;
* adjacent PO comparisons use :func:`fleetledger.operators.sequence.adjacent_change`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators.common import exact_eq, exact_in, null_safe_join
from fleetledger.operators.sequence import adjacent_change
from fleetledger.session import kept

GROUP = ["invoice_id", "oic_instance_id"]
ORDER_COLS = ["line_number"] + schemas.LINE_TIEBREAK_COLS
# What the rules read of a line once it has its position.
RULE_COLS = [*GROUP, "line_number", "org_id", "segment1", "line_type", "tag", "amount", "discount", "lookup_code", "conv_po_num",
             "interface_source_code", "po_distribution_id", "po_header_id", "cancel_flag"]
RANGE_LINES = 50_000  # whole lines that a task sorts in memory
RANGE_BITS = 33  # monotonically_increasing_id numbers the rows of a partition in the bits below


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines over every column except the audit columns."""
    return lines.select(*schemas.LINE_KEY_COLS).distinct()


def ordered_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``copies``, how often each was delivered, and ``okey``, its position among all lines.

    Positions follow invoice, run and the order within them.  Dealing the lines out by ranges of
    that order also brings equal lines together, so whole lines are moved once; all later steps compare numbers.
    Bits from ``RANGE_BITS`` on tell the range.  The lines are written to a table, so every step sees the same positions.
    Many lines get more ranges than the session has shuffle partitions, so that no task has to spill them.
    """
    order = [F.col(c).asc_nulls_last() for c in [*GROUP, *ORDER_COLS]]
    ranges = -(-lines.count() // RANGE_LINES)
    more = [ranges] if ranges > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    once = lines.select(*schemas.LINE_KEY_COLS).repartitionByRange(*more, *order).groupBy(*schemas.LINE_KEY_COLS).agg(F.count(F.lit(1)).alias("copies"))
    placed = once.sortWithinPartitions(*order).withColumn("okey", F.monotonically_increasing_id())
    return kept(placed.select(*RULE_COLS, "copies", "okey"), "invoice_lines")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per (invoice, run): delivered rows and distinct lines; a NULL run is its own group."""
    per_line = lines.groupBy(*schemas.LINE_KEY_COLS).agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy(*GROUP).agg(
        F.sum("copies").cast("long").alias("raw_lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"))


def _has_company() -> Column:
    return F.col("org_id").isNotNull() & F.col("segment1").isNotNull()


def _with_flags(a: DataFrame) -> DataFrame:
    """Add ``company_ok``, ``type_ok`` and ``costed`` to lines that carry their group's company reference."""
    company_ok = F.coalesce(_has_company() & (F.col("org_id") == F.col("ref_org")) & (F.col("segment1") == F.col("ref_seg")), F.lit(False))
    type_ok = F.col("line_type").isNotNull() & (F.col("line_type") != F.lit("TAX"))
    return (a.withColumn("company_ok", company_ok).withColumn("type_ok", F.coalesce(type_ok, F.lit(False)))
            .withColumn("costed", F.col("type_ok") & F.col("company_ok")))


def flagged_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with the flags of :func:`annotate_lines`, but without discounts and net amounts.

    Discounts need a row for each line number; the company reference needs one for each group and range.
    """
    d = ordered_lines(lines).withColumn("range", F.shiftright("okey", RANGE_BITS))
    own = d.groupBy(*GROUP, "range").agg(F.min(F.when(_has_company(), F.struct("okey", "org_id", "segment1"))).alias("ref"))
    first = own.withColumn("ref", F.min("ref").over(Window.partitionBy(*GROUP)))
    info = first.select(*GROUP, "range", F.col("ref.org_id").alias("ref_org"), F.col("ref.segment1").alias("ref_seg"))
    return _with_flags(null_safe_join(d, info, [*GROUP, "range"])).drop("range")


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their order key and the per-line flags the rules need.

    Added columns: ``copies`` and ``okey`` (see :func:`ordered_lines`),
    ``ref_org``/``ref_seg`` (company reference of the group), ``company_ok``,
    ``type_ok``, ``costed``, ``takes_discount`` and ``net_amount``.
    """
    d = ordered_lines(lines)
    both = _has_company()
    # Per line number (NULL is its own): its first line and the pieces of the
    # group reference; then per group: the reference pair and smallest number.
    per_number = d.groupBy(*GROUP, "line_number").agg(
        F.min("okey").alias("first_key"),
        F.min(F.when(both, F.struct("okey", "org_id", "segment1"))).alias("ref"))
    per_group = per_number.groupBy(*GROUP).agg(
        F.min("ref").alias("ref"), F.min("line_number").alias("min_line_number"))
    info = null_safe_join(
        per_number.select(*GROUP, "line_number", "first_key"),
        per_group.select(*GROUP, F.col("ref.org_id").alias("ref_org"), F.col("ref.segment1").alias("ref_seg"),
                         "min_line_number"),
        GROUP, "inner")
    # One join of the lines with a table of one row per line number.
    a = null_safe_join(d, info, GROUP + ["line_number"], "left")
    takes_discount = F.coalesce(
        F.col("line_number").isNotNull() & (F.col("okey") == F.col("first_key"))
        & ~((F.col("line_number") == 0) & (F.col("min_line_number") == 0)),
        F.lit(False))
    net = (F.coalesce(F.col("amount"), F.lit(0))
           + F.when(takes_discount, F.coalesce(F.col("discount"), F.lit(0))).otherwise(F.lit(0)))
    return (_with_flags(a)
            .withColumn("takes_discount", takes_discount)
            .withColumn("net_amount", net.cast(schemas.MONEY))
            .drop("first_key"))


def discount_once(lines: DataFrame) -> DataFrame:
    """Net amount of every distinct line: amount plus the discount on the first line of each number."""
    a = annotate_lines(lines)
    return a.select("invoice_id", "oic_instance_id", "line_number", "tag", "line_type", "amount", "discount",
                    "net_amount")


def company_consistency(lines: DataFrame) -> DataFrame:
    """Per group, the number of distinct lines whose (org id, company code) differs from the reference."""
    a = annotate_lines(lines)
    return a.groupBy(*GROUP).agg(F.count(F.when(~F.col("company_ok"), F.lit(1))).cast("long").alias("failing_lines"))


def _sums() -> list[Column]:
    """Costed net amounts of a group's lines, summed for each bucket."""
    return [F.expr(f"CAST(coalesce(sum(CASE WHEN costed AND tag = '{b}' THEN net_amount END), 0) AS {schemas.MONEY.simpleString()}) AS {b.lower()}")
            for b in schemas.BUCKETS]


def bucket_sums(a: DataFrame) -> DataFrame:
    """Per group of annotated lines, the eleven bucket sums and whether a costed line has an unknown tag."""
    unknown = F.coalesce(F.max(F.col("costed") & ~exact_in(F.col("tag"), schemas.BUCKETS)), F.lit(False))
    return a.groupBy(*GROUP).agg(*_sums(), unknown.alias("unknown_tag"))


def cost_buckets(lines: DataFrame) -> DataFrame:
    """Per (invoice, run): costed net amounts summed into the eleven buckets by tag."""
    return bucket_sums(annotate_lines(lines))


def last_attributes(a: DataFrame) -> DataFrame:
    """Per group of annotated lines: area of the last costed line, converted PO and source of the last ones."""
    costed = F.col("costed")
    no_dist = F.col("po_distribution_id").isNull()
    agg = a.groupBy(*GROUP).agg(
        F.max(F.when(costed, F.struct("okey", "lookup_code"))).alias("a"),
        F.max(F.when(costed & no_dist, F.struct("okey", "conv_po_num"))).alias("c"),
        F.max(F.when(costed & ~no_dist, F.struct("okey", "interface_source_code"))).alias("s"))
    return agg.select(
        *GROUP,
        F.when(F.col("a").isNull(), F.lit(schemas.DEFAULT_AREA)).otherwise(F.col("a.lookup_code")).alias("area"),
        F.col("c.conv_po_num").alias("conv_po"),
        F.col("s.interface_source_code").alias("source_code"))


def last_line_attributes(lines: DataFrame) -> DataFrame:
    return last_attributes(annotate_lines(lines))


def po_conflicts(a: DataFrame, pieces: int | None = None) -> DataFrame:
    """Per group: adjacent costed lines matched to different POs.

    Lines without a PO distribution compare converted PO numbers; lines with one
    compare PO header ids.  Returns ``conv_po_conflict``, ``header_conflict``
    and ``last_conflict`` (struct of the order key and ``kind`` 0/1 of the last
    failing line) for groups that have costed lines.
    """
    seq = a.where("costed").select(
        *GROUP, "okey", *([] if pieces else [F.shiftright("okey", RANGE_BITS).alias("piece")]),
        F.col("po_distribution_id").isNotNull().cast("int").alias("kind"),
        F.when(F.col("po_distribution_id").isNotNull(), F.col("po_header_id").cast("string"))
         .otherwise(F.col("conv_po_num")).alias("val"))
    changes = adjacent_change(seq, GROUP + ["kind"], "okey", "val", pieces)
    return changes.groupBy(*GROUP).agg(
        F.coalesce(F.max(F.when(F.col("kind") == 0, F.col("changed"))), F.lit(False)).alias("conv_po_conflict"),
        F.coalesce(F.max(F.when(F.col("kind") == 1, F.col("changed"))), F.lit(False)).alias("header_conflict"),
        F.max(F.when(F.col("changed"), F.struct(F.col("last_change_key").alias("okey"), "kind"))).alias("last_conflict"))


def multiple_po_check(lines: DataFrame, pieces: int | None = None) -> DataFrame:
    a = annotate_lines(lines)
    groups = a.select(*GROUP).distinct()
    c = po_conflicts(a, pieces)
    out = null_safe_join(groups, c, GROUP, "left")
    return out.select(*GROUP, F.coalesce("conv_po_conflict", F.lit(False)).alias("conv_po_conflict"),
                      F.coalesce("header_conflict", F.lit(False)).alias("header_conflict"))


def cancelled_po_check(lines: DataFrame) -> DataFrame:
    """Groups with costed lines matched to a cancelled PO (flag exactly 'Y')."""
    a = annotate_lines(lines)
    agg = a.groupBy(*GROUP).agg(
        F.count(F.when(F.col("costed") & exact_eq(F.col("cancel_flag"), "Y"), F.lit(1))).cast("long")
        .alias("cancelled_lines"))
    return agg.where(F.col("cancelled_lines") > 0)


def unmatched_po_check(lines: DataFrame) -> DataFrame:
    """Groups that have costed lines but none matched to a PO."""
    a = annotate_lines(lines)
    matched = F.col("po_distribution_id").isNotNull() | F.col("conv_po_num").isNotNull()
    agg = a.groupBy(*GROUP).agg(
        F.count(F.when(F.col("costed"), F.lit(1))).cast("long").alias("costed_lines"),
        F.count(F.when(F.col("costed") & matched, F.lit(1))).alias("matched"))
    return agg.where((F.col("costed_lines") > 0) & (F.col("matched") == 0)).drop("matched")


def line_checks(a: DataFrame, pieces: int | None = None) -> DataFrame:
    """Per group of annotated lines, everything the invoice message needs.

    Columns: group keys, ``last_conflict`` (struct or NULL), ``company_failures``
    (after the last conflict when there is one, else all), ``unknown_first``
    (an unknown tag precedes every company failure), ``line_error``.
    """
    conflicts = po_conflicts(a, pieces)
    with_p = null_safe_join(a, conflicts.select(*GROUP, "last_conflict"), GROUP, "left")
    fail = ~F.col("company_ok")
    unknown = F.col("costed") & ~exact_in(F.col("tag"), schemas.BUCKETS)
    after_p = F.col("last_conflict").isNull() | (F.col("okey") > F.col("last_conflict.okey"))
    agg = with_p.groupBy(*GROUP).agg(
        F.first("last_conflict", ignorenulls=True).alias("last_conflict"),
        F.count(F.when(fail & after_p, F.lit(1))).cast("int").alias("company_failures"),
        F.count(F.when(fail, F.lit(1))).cast("int").alias("all_company_failures"),
        F.min(F.when(fail, F.col("okey"))).alias("first_fail"),
        F.min(F.when(unknown, F.col("okey"))).alias("first_unknown"))
    unknown_first = F.col("first_unknown").isNotNull() & (
        F.col("first_fail").isNull() | (F.col("first_unknown") < F.col("first_fail")))
    line_error = (F.col("last_conflict").isNotNull() | (F.col("all_company_failures") > 0)
                  | F.col("first_unknown").isNotNull())
    return agg.select(*GROUP, "last_conflict", "company_failures", unknown_first.alias("unknown_first"),
                      line_error.alias("line_error"))


def error_message(checks: DataFrame, number_col: str = "invoice_number", org_col: str = "org_id", most: int | None = None):
    """Column expression of the invoice's single line-error message (NULL when there is none).

    ``most`` bounds how often the company text is repeated, so that the message of an
    invoice with very many failing lines stays short.

    A multiple-PO failure replaces earlier text and company failures after it
    append; otherwise an unknown bucket opens the message only when it came
    before every company failure, and each company failure appends.
    """
    n = F.coalesce(F.col(number_col), F.lit(""))
    o = F.coalesce(F.col(org_col).cast("string"), F.lit(""))

    def fill(template: str):
        head, rest = template.split("{n}")
        mid, tail = rest.split("{o}")
        return F.concat(F.lit(head), n, F.lit(mid), o, F.lit(tail))

    times = F.coalesce(F.col("company_failures"), F.lit(0))
    company = F.repeat(fill(schemas.MSG_COMPANY), times if most is None else F.least(times, F.lit(most)))
    conflict_text = F.when(F.col("last_conflict.kind") == 0, fill(schemas.MSG_MULTI_CONV_PO)) \
        .otherwise(fill(schemas.MSG_MULTI_PO_HEADER))
    start = F.when(F.col("last_conflict").isNotNull(), conflict_text) \
        .when(F.col("unknown_first"), F.lit(schemas.MSG_UNKNOWN_BUCKET)).otherwise(F.lit(""))
    return F.when(F.col("line_error"), F.concat(start, company))


def line_summary(a: DataFrame, pieces: int | None = None) -> DataFrame:
    """Everything an extract needs per (invoice, run) from its annotated lines, in one aggregation.

    Combines :func:`line_checks`, :func:`bucket_sums` and :func:`last_attributes`:
    the PO conflicts are computed first and joined to the lines, and one grouped
    aggregate yields the message inputs, the conflicts, the number of delivered
    lines, the eleven bucket sums and the last-line attributes.
    """
    conflicts = po_conflicts(a, pieces)
    w = null_safe_join(a, conflicts, GROUP, "left")
    fail = ~F.col("company_ok")
    costed = F.col("costed")
    unknown = costed & ~exact_in(F.col("tag"), schemas.BUCKETS)
    after_p = F.col("last_conflict").isNull() | (F.col("okey") > F.col("last_conflict.okey"))
    no_dist = F.col("po_distribution_id").isNull()
    agg = w.groupBy(*GROUP).agg(
        F.first("last_conflict", ignorenulls=True).alias("last_conflict"),
        F.count(F.when(fail & after_p, F.lit(1))).cast("int").alias("company_failures"),
        F.count(F.when(fail, F.lit(1))).cast("int").alias("all_company_failures"),
        F.min(F.when(fail, F.col("okey"))).alias("first_fail"),
        F.min(F.when(unknown, F.col("okey"))).alias("first_unknown"),
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("conv_po_conflict", "header_conflict")],
        F.sum("copies").alias("line_rows"),
        *_sums(),
        F.max(F.when(costed, F.struct("okey", "lookup_code"))).alias("__a"),
        F.max(F.when(costed & no_dist, F.struct("okey", "conv_po_num"))).alias("__c"),
        F.max(F.when(costed & ~no_dist, F.struct("okey", "interface_source_code"))).alias("__s"))
    unknown_first = F.col("first_unknown").isNotNull() & (
        F.col("first_fail").isNull() | (F.col("first_unknown") < F.col("first_fail")))
    line_error = (F.col("last_conflict").isNotNull() | (F.col("all_company_failures") > 0)
                  | F.col("first_unknown").isNotNull())
    return agg.select(
        *GROUP, "last_conflict", "company_failures", unknown_first.alias("unknown_first"),
        line_error.alias("line_error"), "conv_po_conflict", "header_conflict", "line_rows", *schemas.BUCKET_COLS,
        F.col("first_unknown").isNotNull().alias("unknown_tag"),
        F.when(F.col("__a").isNull(), F.lit(schemas.DEFAULT_AREA)).otherwise(F.col("__a.lookup_code")).alias("area"),
        F.col("__c.conv_po_num").alias("conv_po"), F.col("__s.interface_source_code").alias("source_code"))
