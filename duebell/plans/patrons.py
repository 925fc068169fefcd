"""SMS subscription status and phone number quality reports for patrons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    struct,
    when,
)

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.functions.contacts import (
    NATIONAL_NUMBER_DIGITS,
    language_code,
    mentions_channel,
    normalize_phone,
    strip_phone,
)
from duebell.functions.times import local_date
from duebell.operators.graphs import connected_components
from duebell.operators.holds import ready_holds
from duebell.operators.joins import lookup_join
from duebell.operators.loans import (
    has_notifiable_reason,
    is_due_soon,
    is_overdue,
    is_too_old,
    open_loans,
)
from duebell.operators.patrons import (
    CHANNEL_SETTING,
    MOBILE_SETTING,
    VOICE_SETTING,
    non_deleted_patrons,
    setting_values,
    sms_opt_ins,
    subscribers,
)
from duebell.session import materialize
from duebell.sources.tables import Source, open_tables


def patron_sms_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patron's mobile number, channels and SMS status: the first failed check, or ``subscribed``."""
    tables = open_tables(spark, source)
    setting_name = col("name")
    # Wrap each setting in a struct to distinguish a null value from a missing row.
    settings = (
        tables.usr_setting.where(setting_name.isin(MOBILE_SETTING, CHANNEL_SETTING))
        .groupBy("usr")
        .agg(
            F.max(when(setting_name == MOBILE_SETTING, struct("value"))).alias(
                "mobile"
            ),
            F.max(when(setting_name == CHANNEL_SETTING, struct("value"))).alias(
                "channels"
            ),
        )
        .withColumn("chose_sms", mentions_channel("channels.value"))
    )
    patrons = tables.patron.withColumnRenamed("id", "usr").join(settings, "usr", "left")
    return patrons.selectExpr(
        "usr",
        "mobile.value AS mobile",
        "channels.value AS channels",
        """CASE WHEN deleted IS NOT FALSE THEN 'deleted'
                WHEN barcode IS NULL THEN 'no_card'
                WHEN mobile IS NULL THEN 'no_mobile_setting'
                WHEN channels IS NULL THEN 'no_channel_setting'
                WHEN chose_sms THEN 'subscribed'
                ELSE 'sms_not_chosen' END AS status""",
    )


def phone_number_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each mobile number's length and compare its export and test message normalizations."""
    mobile_numbers = setting_values(
        open_tables(spark, source).usr_setting, MOBILE_SETTING, "mobile"
    )
    normalized_numbers = mobile_numbers.select(
        "usr",
        normalize_phone("mobile").alias("export_number"),
        strip_phone("mobile").alias("message_number"),
    )
    return normalized_numbers.selectExpr(
        "*",
        f"""CASE WHEN length(export_number) > {NATIONAL_NUMBER_DIGITS} THEN 'long'
                 WHEN length(export_number) = {NATIONAL_NUMBER_DIGITS} THEN 'ok'
                 WHEN length(export_number) > 0 THEN 'short'
                 ELSE 'missing' END AS verdict""",
        "export_number <=> message_number AS forms_agree",
    )


def shared_phone_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return mobile numbers shared by multiple subscribers, such as family phones and placeholders."""
    tables = open_tables(spark, source)
    return (
        subscribers(tables)
        .join(setting_values(tables.usr_setting, MOBILE_SETTING, "mobile"), "usr")
        .withColumn("phone", normalize_phone("mobile"))
        .where(length("phone") == NATIONAL_NUMBER_DIGITS)
        .groupBy("phone")
        .agg(
            count("*").alias("subscribers"),
            F.min("usr").alias("first_usr"),
            count_distinct("home_ou").alias("libraries"),
            count_distinct(language_code("locale")).alias("languages"),
        )
        .where("subscribers > 1")
    )


def subscription_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the SMS subscription rate of non-deleted patrons by library and language, with subtotals."""
    tables = open_tables(spark, source)
    opt_ins = sms_opt_ins(tables.usr_setting).selectExpr("usr", "true AS opted_in")
    return (
        non_deleted_patrons(tables.patron)
        .join(opt_ins, "usr", "left")
        .withColumn("language", coalesce(language_code("locale"), lit("unknown")))
        .cube("home_ou", "language")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'library_language', 'library', 'language', 'total') AS group_level"
            ),
            expr("count(*) AS patrons"),
            expr("count_if(opted_in AND patron_barcode IS NOT NULL) AS subscribers"),
        )
        .selectExpr(
            "group_level",
            "home_ou",
            "language",
            "patrons",
            "subscribers",
            "subscribers / patrons AS subscriber_share",
        )
    )


def patron_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group non-deleted patrons transitively by shared mobile or voice numbers to find households and duplicates.

    To avoid a patron self-join, the graph uses phone numbers as nodes and patrons with two numbers as
    edges. A placeholder number shared by a million accounts is therefore a single node.
    """
    tables = open_tables(spark, source)
    phone_nodes = (
        tables.usr_setting.where(col("name").isin(MOBILE_SETTING, VOICE_SETTING))
        .select("usr", normalize_phone("value").alias("phone"))
        .selectExpr(
            "usr",
            f"if(length(phone) = {NATIONAL_NUMBER_DIGITS}, try_cast(phone AS bigint), NULL) AS phone",
        )
        .groupBy("usr")
        .agg(F.min("phone").alias("node"), F.max("phone").alias("other_node"))
    )
    patrons = materialize(
        non_deleted_patrons(tables.patron)
        .select("usr")
        .join(phone_nodes, "usr", "left"),
        "patron-numbers",
    )
    components = connected_components(
        patrons.where("node != other_node").selectExpr("node AS a", "other_node AS b")
    )
    members = lookup_join(patrons.where("node IS NOT NULL"), components, "node")
    members = materialize(
        members.selectExpr("usr", "coalesce(component, node) AS component"),
        "contact-groups",
    )
    groups = members.groupBy("component").agg(
        F.min("usr").alias("group_id"), count("*").alias("group_size")
    )
    singleton_groups = patrons.where("node IS NULL").selectExpr(
        "usr", "usr AS group_id", "1L AS group_size"
    )
    return (
        lookup_join(members, groups, "component")
        .drop("component")
        .unionByName(singleton_groups)
    )


def patron_notice_digest(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Summarize ready holds, due-soon loans and overdue loans per subscriber."""
    tables = open_tables(spark, source)
    overdue = is_overdue(clock)
    notifiable = is_due_soon(clock) | (
        overdue & ~is_too_old(clock) & has_notifiable_reason()
    )
    loans = open_loans(tables.loans).where(notifiable)
    loans = loans.select(
        "usr",
        overdue.alias("is_overdue"),
        struct("due_date", "circ_id").alias("urgency"),
    )
    holds = ready_holds(tables.holds, clock).select("usr", "shelf_expire_time")
    digests = (
        loans.unionByName(holds, allowMissingColumns=True)
        .groupBy("usr")
        .agg(
            expr("count(shelf_expire_time) AS ready_holds"),
            expr("count_if(NOT is_overdue) AS due_soon"),
            expr("count_if(is_overdue) AS overdue"),
            local_date(F.min("shelf_expire_time"), clock.zone).alias("pickup_by"),
            expr("min(urgency).circ_id AS most_urgent_loan"),
        )
    )
    return subscribers(tables).select("usr", "patron_barcode").join(digests, "usr")
