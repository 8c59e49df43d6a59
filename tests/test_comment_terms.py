"""Words that set the escalated comments of an issue apart."""

import math
import random
from collections import Counter

import regex

from callscope.plans.tickets import escalation_comment_terms
from tests.test_edge_cases import bundle, utc


def test_matches_a_plain_count(spark):
    # Comments made up for this test, in several scripts.
    rng = random.Random(4)
    vocabulary = ["late", "Late", "LATE!", "कॉल", "नहीं", "refund", "Straße", "2nd", "日本", "ok", "x", "उत्तर-दिया", "__", "ЦЕНА", "цена"]
    details, comments = [], []
    for i in range(300):
        issue = rng.choice([None, "A", "A", "A", "a", "B;C", ""])
        comment = rng.choice([None, "", " ".join(rng.choices(vocabulary[: 6 if issue == "A" else 15], k=rng.randrange(9)))])
        action = rng.choice(["Escalate To L2", "x;escalate to ops", "Closed", None])
        details.append({"id": i, "created_at": utc(2024, 3, 1), "issue_v2": issue, "actions_taken_v2": action,
                        "extra_data": None if comment is None else {"Action_Comments__c": comment}})
        if issue is not None and comment is not None and action and "escalate to" in action.lower():
            comments.append((issue, set(regex.findall(r"[\p{L}\p{M}\p{N}]+", comment.lower()))))
    n, everywhere = Counter(i for i, _ in comments), Counter(w for _, words in comments for w in words)
    held = Counter((i, w) for i, words in comments for w in words)
    scores = {(i, w): round(c * math.log((c / n[i]) / (everywhere[w] / len(comments))), 9)
              for (i, w), c in held.items() if c * len(comments) > everywhere[w] * n[i]}
    expected = {(i, w, held[i, w], score, rank) for (i, w), score in scores.items()
                if (rank := 1 + sum(other > score for (j, _), other in scores.items() if j == i)) <= 3}
    rows = {(r.issue_v2, r.word, r.comments, round(r.score, 9), r.rank)
            for r in escalation_comment_terms(bundle(spark, sf_case_cc_details=details), 3).collect()}
    assert rows == expected and {"कॉल", "नहीं", "日本", "цена", "2nd"} <= set(everywhere)
