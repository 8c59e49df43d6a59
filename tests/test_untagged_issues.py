"""Issues named for ticket details that were saved without one."""

import random

from callscope.plans.models import untagged_ticket_issues
from callscope.sources.tables import SupportTables
from tests.test_edge_cases import bundle, utc


def run(spark, t, path):
    rows = {r.detail_id: (r.issue, r.confidence) for r in untagged_ticket_issues(t, str(path)).collect()}
    return rows, spark.read.parquet(str(path)).first()


def test_learns_issues_from_comments_of_any_script(spark, tmp_path):
    # Comments made up for this test; half of the late ones are tagged with a second issue.
    rng = random.Random(6)
    signs = {"Late": ["delay", "देर"], "Refund": ["money", "पैसा"], "App": ["crash", "アプリ"]}
    details, truth = [], {}
    for i in range(1500):
        issue = rng.choices([*signs], [3, 2, 1])[0]
        comment = " ".join([rng.choice(signs[issue]), *rng.choices(["the", "driver", "said", "और"], k=4)])
        tags = rng.choice([None, "", " ; "]) if i % 5 == 0 else f" {issue};Other;" if issue == "Late" and i % 2 else issue
        details.append({"id": i, "created_at": utc(2024, 3, 1), "issue_v2": tags, "extra_data": {"Action_Comments__c": comment}})
        if i % 5 == 0:
            truth[i] = issue
    details.append({"id": 9999, "created_at": utc(2024, 3, 1)})
    rows, quality = run(spark, bundle(spark, sf_case_cc_details=details), tmp_path / "q")
    assert set(rows) == {*truth, 9999} and all(issue in (*signs, "Other") and 0 <= chance <= 1 for issue, chance in rows.values())
    assert sum(rows[i][0] == issue for i, issue in truth.items()) > 0.95 * len(truth)
    assert quality.model_used and quality.model_accuracy > 0.95 > quality.commonest_accuracy


def test_names_the_commonest_issue_where_nothing_can_be_learnt(spark, tmp_path):
    details = [{"id": i, "created_at": utc(2024, 3, 1), "issue_v2": "A" if i % 3 else "B"} for i in range(300)] + [{"id": 999, "created_at": utc(2024, 3, 1)}]
    rows, quality = run(spark, bundle(spark, sf_case_cc_details=details), tmp_path / "q")
    assert rows == {999: ("A", 200 / 300)} and not quality.model_used
    few = bundle(spark, sf_case_cc_details=details[-1:])
    assert run(spark, few, tmp_path / "none")[0] == {999: (None, None)}
    assert run(spark, bundle(spark, sf_case_cc_details=details[:1] + details[-1:]), tmp_path / "one")[0] == {999: ("B", 1.0)}


def test_whole_table_is_at_least_as_good_as_the_commonest_issue(spark, sf_dir, tmp_path, duck):
    rows, quality = run(spark, SupportTables(spark, sf_dir), tmp_path / "q")
    untagged = duck.sql("SELECT id FROM sf_case_cc_details WHERE coalesce(regexp_replace(issue_v2, '[;\\s]', '', 'g'), '') = ''").fetchall()
    assert {i for i, in untagged} == set(rows) and len(rows)
    assert not quality.model_used or quality.model_accuracy > quality.commonest_accuracy
