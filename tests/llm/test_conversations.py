import hashlib
import heapq
import itertools
import random

from tallyho.llm.conversations import cheapest_edits, repair_digests, repair_reports, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string"
PAIRS = {"su", "ua", "au"}


def brute_force(rows):
    """Cheapest, then first in ASCII order, by uniform-cost search over whole edit strings. Rows are (role, fault)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        turn = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, turn))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault < 2:
                heapq.heappush(heap, (cost + 2 + fault, audit + "R", at + 1, turn))
                if role == turn or (role == "s" and not last):
                    heapq.heappush(heap, (cost + fault, audit + "K", at + 1, role))


def codes(rows):
    return bytes(4 * " sua".index(role) + fault for role, fault in rows)


def test_all_short_conversations_get_the_first_of_their_cheapest_repairs():
    kinds = list(itertools.product(" sua", range(3)))
    for n in range(4):
        for rows in itertools.product(kinds, repeat=n):
            assert cheapest_edits(codes(rows)) == brute_force(rows), rows


def test_long_conversations_across_blocks():
    rng = random.Random(5)
    for n in [31, 32, 33, 64, 65, 200]:
        for _ in range(20):
            rows = [(rng.choice(" ssuuuaaa"), rng.choice([0, 0, 0, 1, 2])) for _ in range(n)]
            assert cheapest_edits(codes(rows)) == brute_force(rows)


def test_a_conversation_of_many_messages_takes_time_in_proportion():
    cost, audit = cheapest_edits(codes([("u", 0)] * 20_000))
    assert cost == 20_000 and len(audit) == 20_000


def test_faults_repairs_and_digests(spark):
    # Made-up chat turns for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"), (1, 3, "assistant", "Hi"), (1, 5, "user", " \t"),
        (2, None, "user", "Yes."), (2, 0, "user", None), (2, 4, None, "No."),
        (3, 0, "user", ""),
        (None, None, None, None), (None, 2, "assistant", "Alone."),
    ]
    got = {r.conv_id: r for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 1, 7, "KKKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi").hexdigest()
    two = got[2]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (3, 1, 2, 5, "KDR")
    assert two.repaired_sha256 == hashlib.sha256(b"user:Yes.\nassistant:No.").hexdigest()
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (3, "D", hashlib.sha256(b"").hexdigest())
    assert (got[None].audit, got[None].cost) == ("DIK", 5)


def test_repaired_messages_are_sound_and_every_conversation_is_reported(spark):
    # Made-up chat turns for this test, with repeated rows and equal turns.
    rng = random.Random(7)
    rows = [
        (rng.randrange(60), rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", None]),
         rng.choice(["One.", "Two?", "three", "", None, "Long text. " * 2000]))
        for _ in range(500)
    ]
    messages = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("turn", "t").selectExpr("*", "t turn", "1 place", "'x' audit", "2 report")
    reports = {r.conv_id: r for r in repair_reports(messages).collect()}
    assert set(reports) == {r[0] for r in rows}
    left = {}
    for r in sorted(repaired_messages(messages).collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append(r)
    for conv, report in reports.items():
        found = left.get(conv, [])
        roles = "".join(r.role[0] for r in found)
        assert all(a + b in PAIRS for a, b in itertools.pairwise(roles)) and roles[-1:] in ("", "a")
        assert "".join(r.edit for r in found) == report.audit.replace("D", "")
        assert len(report.audit.replace("I", "")) == sum(r[0] == conv for r in rows)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_digests(nothing).count() == 0 and repaired_messages(nothing).count() == 0
