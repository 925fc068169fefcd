"""Tests for the lending rule implementations."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import udtf

from duebell import Tables
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.operators.house_rules import HouseRules
from duebell.operators.policy import RENEW_ARGUMENTS, table_function_rule, table_rule
from duebell.operators.rule_matrix import RuleMatrix
from duebell.plans import policies, renewals
from duebell.plans.notices import courtesy_notices
from duebell.session import materialize, create_small_dataframe
from duebell.sources.stored import StoredTable
from tests.library import BRANCH, NORTH, SYSTEM, WEST, Library
from tests.support import to_sorted_tuples


def test_rule_matches_its_materialized_results(spark, folders):
    tables = Tables.from_folder(spark, folders["awkward"])
    rule_results_df = materialize(
        policies.new_books_rule(tables)(
            tables.loans.select(*RENEW_ARGUMENTS).distinct()
        ),
        "answers",
    )
    verdicts_df = policies.custom_renewal_policy(
        spark, tables, rule=table_rule(rule_results_df)
    )
    assert to_sorted_tuples(verdicts_df) == to_sorted_tuples(
        policies.custom_renewal_policy(spark, tables)
    )


def test_table_function_rule_supports_sql_and_python_udtfs(spark):
    @udtf(returnType="success boolean")
    class RenewTest:
        def eval(self, copy_id, circ_lib):
            if copy_id > 1:
                yield from [(circ_lib == 10,), (None,)]

    spark.udtf.register("python_renew_test", RenewTest)
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION sql_renew_test(copy_id bigint, circ_lib bigint)
           RETURNS TABLE (success boolean)
           RETURN SELECT explode(if(copy_id > 1, array(circ_lib = 10, NULL), array()))"""
    )
    library = Library()
    loan_ids = (
        library.loan(target_copy=1),
        library.loan(circ_lib=BRANCH),
        library.loan(circ_lib=WEST),
    )
    for function_name in ("sql_renew_test", "python_renew_test"):
        rule = table_function_rule(function_name, ["copy_id", "circ_lib"])
        verdicts_df = policies.custom_renewal_policy(
            spark, library.tables(spark), rule=rule
        )
        assert to_sorted_tuples(verdicts_df) == [
            (loan_ids[0], 0, False),
            (loan_ids[1], 2, True),
            (loan_ids[2], 2, False),
        ]


def test_table_rule_accepts_any_nonempty_subset_of_join_keys(spark):
    library = Library()
    copy_id = library.copy()
    for pickup_lib in (BRANCH, BRANCH, WEST):
        library.hold(mapped_to=[copy_id], pickup_lib=pickup_lib)
    rule_results = [
        (BRANCH, 7, False),
        (BRANCH, 3, True),
        (WEST, 1, None),
        (WEST, 2, True),
    ]
    rule_results_df = create_small_dataframe(
        spark, rule_results, "pickup_lib bigint, seq int, success boolean"
    )
    tables = library.tables(spark)
    assert to_sorted_tuples(
        policies.custom_hold_permit_rule(
            spark, tables, rule=table_rule(rule_results_df)
        )
    ) == [(copy_id, 3, 2)]
    with pytest.raises(ValueError, match="at least one of the columns"):
        policies.custom_hold_permit_rule(
            spark, tables, rule=table_rule(rule_results_df.drop("pickup_lib"))
        )


def test_house_rules_generate_courtesy_notices_without_stored_policy_results(spark):
    library = Library()
    renewable_loan = library.loan()
    held_copy = library.copy()
    nonrenewable_loan = library.loan(target_copy=library.copy(location="Reading Room"))
    held_loan = library.loan(target_copy=held_copy)
    debtor = library.patron()
    library.debt(debtor, "10.01")
    over_inherited_limit = library.loan(
        usr=debtor, circ_lib=library.unit(parent_ou=BRANCH)
    )
    library.hold(mapped_to=[held_copy])
    library.hold(mapped_to=[held_copy], usr=library.patron(deleted=True))
    library.rows["policy_result"].clear()
    tables = library.tables(spark)
    policy = HouseRules(tables, SNAPSHOT_CLOCK, not_renewable=["Reading Room"]).policy()
    notices_df = courtesy_notices(spark, tables, policy=policy).select(
        "circ_id", "hold_count", "renewal_remaining"
    )
    assert to_sorted_tuples(notices_df) == [
        (renewable_loan, 0, 2),
        (nonrenewable_loan, 0, 0),
        (held_loan, 1, 0),
        (over_inherited_limit, 0, 0),
    ]


def test_blocking_penalty_codes_are_configurable(spark):
    library = Library()
    usr = library.patron(
        penalties=[
            {"standing_penalty": code, "stop_date": None} for code in (20, 4, 2, 4)
        ]
    )
    assert to_sorted_tuples(
        renewals.blocking_penalties(spark, library.tables(spark), codes=[4, 20])
    ) == [(usr, "4,20", None, 0)]


def test_most_specific_matrix_rule_takes_precedence(spark):
    library = Library()
    for group, parent in {1: None, 2: 1, 3: 2}.items():
        library.add("patron_group", id=group, parent=parent, name="group")
    rules = [
        (1, NORTH, 3, "dvd", {"allowed": True}),
        (
            2,
            SYSTEM,
            None,
            None,
            {"allowed": True, "max_items": 1, "max_owed": Decimal("5.00")},
        ),
        (3, SYSTEM, None, "dvd", {"allowed": False}),
        (4, SYSTEM, 1, None, {"allowed": False}),
        (5, SYSTEM, 2, None, {"allowed": True}),
        (6, SYSTEM, 2, None, {"allowed": False}),
        (7, BRANCH, None, None, {"allowed": None}),
        (9, BRANCH, 99, None, {"allowed": False}),
    ]
    for rule_id, org_unit, group, item_type, outcome in rules:
        library.add(
            "policy_rule",
            id=rule_id,
            test_name="renew",
            org_unit=org_unit,
            grp=group,
            item_type=item_type,
            **outcome
        )
    library.add(
        "policy_rule",
        id=8,
        test_name="permit",
        org_unit=BRANCH,
        allowed=True,
        max_items=1,
    )

    def add_loan(group=None, item_type=None, owed="0.00", **overrides):
        usr = overrides.pop("usr", None) or library.patron()
        copy_id = library.copy()
        library.add("copy_profile", copy_id=copy_id, item_type=item_type)
        if group:
            library.add("patron_profile", usr=usr, grp=group)
        return library.loan(
            usr=usr, target_copy=copy_id, balance_owed=Decimal(owed), **overrides
        )

    multi_loan_patron = library.patron()
    expected = [
        (add_loan(owed="5.00"), 2, "ok"),
        (add_loan(owed="5.01"), 2, "owed"),
        (add_loan(usr=multi_loan_patron), 2, "items"),
        (add_loan(usr=multi_loan_patron, item_type="dvd"), 3, "refused"),
        (add_loan(group=1, item_type="dvd"), 4, "refused"),
        (add_loan(group=3, item_type="dvd"), 5, "ok"),
        (add_loan(group=3, item_type="dvd", circ_lib=NORTH), 1, "ok"),
        (add_loan(group=3, item_type="DVD", circ_lib=NORTH), None, "no_rule"),
        (add_loan(group=99), 2, "ok"),
        (add_loan(circ_lib=99), None, "no_rule"),
    ]
    expected_without_notice = [
        (add_loan(usr=99, group=3), 5, "missing"),
        (library.loan(target_copy=99), 2, "missing"),
        (library.hold(mapped_to=[library.copy()]), 8, "ok"),
    ]
    tables = library.tables(spark)
    verdicts_df = policies.native_policy_evaluation(spark, tables)
    assert (
        to_sorted_tuples(verdicts_df.select("source_id", "rule_id", "reason"))
        == expected + expected_without_notice
    )
    notices_df = courtesy_notices(
        spark, tables, policy=RuleMatrix(tables, SNAPSHOT_CLOCK).policy()
    )
    assert to_sorted_tuples(notices_df.select("circ_id", "renewal_remaining")) == [
        (loan_id, 2 * (reason == "ok")) for loan_id, _, reason in expected
    ]


def test_work_list_contains_unanswered_policy_calls_needed_by_notices(spark, tmp_path):
    library = Library()
    unanswered_copy = library.copy()
    refused_copy = library.copy()
    library.loan(target_copy=unanswered_copy, renew=())
    library.loan(target_copy=unanswered_copy)
    library.loan(target_copy=refused_copy, renew=(None,))
    library.hold(mapped_to=[unanswered_copy, refused_copy], permit=())
    library.hold(mapped_to=[unanswered_copy], permit=(None,))
    calls_df = policies.unanswered_policy_calls(
        spark, library.tables(spark), work_list_dir=tmp_path
    )
    assert to_sorted_tuples(
        calls_df.select("test_name", "copy_id", "loans", "answered")
    ) == [
        ("permit", unanswered_copy, 2, False),
        ("permit", unanswered_copy, 2, True),
        ("renew", unanswered_copy, 1, False),
        ("renew", unanswered_copy, 1, True),
        ("renew", refused_copy, 1, True),
    ]
    work_list = StoredTable(spark, tmp_path, "test_name string, copy_id bigint")
    assert to_sorted_tuples(work_list.read()) == [
        ("permit", unanswered_copy),
        ("renew", unanswered_copy),
    ]


def test_house_rules_what_if_compares_each_row_with_stored_verdict(spark):
    library = Library()
    library.loan(
        id=1, usr=library.patron(id=11), target_copy=library.copy(id=21), renew=(False,)
    )
    library.loan(
        id=2,
        usr=library.patron(id=12, barcode=None),
        target_copy=library.copy(id=22, location="New"),
    )
    library.debt(12, "10.01")
    library.hold(id=3, usr=11, requestor=99, mapped_to=[22])
    assert to_sorted_tuples(
        policies.house_rules_what_if(
            spark, library.tables(spark), not_renewable=["New"]
        )
    ) == [
        ("permit", 3, BRANCH, 22, 11, False, "requestor_unknown_or_deleted", True),
        ("renew", 1, BRANCH, 21, 11, True, "", False),
        (
            "renew",
            2,
            BRANCH,
            22,
            12,
            False,
            "no_card,over_limit_fines,location_not_renewable",
            True,
        ),
    ]
