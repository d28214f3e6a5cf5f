"""Response bodies and measures of unusual form."""

from permitlake.operators.bids import coerce_measures
from permitlake.schemas import API_RESPONSES, MEASURES
from permitlake.sources.responses import flatten_records, record_field_types, response_status


def test_text_after_the_object_makes_a_body_corrupt(spark):
    good = '{"success": true, "result": {"records": []}}'
    bodies = [good, good + " \n", good + " junk", good + good, good + ',"end"', good + ",1", good[:-1],
              '{"success": true, "success": true}', "[1]"]
    rows = [(n, "p", None, None, None, body) for n, body in enumerate(bodies)]
    found = response_status(spark.createDataFrame(rows, API_RESPONSES)).orderBy("response_id").collect()
    assert [r.status for r in found] == ["empty"] * 2 + ["corrupt"] * 7


def test_numbers_keep_their_text(spark):
    # Made-up bodies: numbers in several notations, digits inside strings, and texts that are no numbers.
    def body(number):
        return '{"success":true,"result":{"records":[{"_id":7,"premium":%s,"remarks":"a \\"1, 2]"}]}}' % number

    numbers = ["10.50", "100.0", "1.2e5", "1E2", "-0", "100", "12345678901234567890123", "01", "1.2.3", "1 2"]
    landed = spark.createDataFrame([(i, body(n)) for i, n in enumerate(numbers)], "response_id long, body string")
    found = {r.response_id: r for r in flatten_records(landed).collect()}
    assert [found[i].premium for i in range(7)] == numbers[:7] and len(found) == 7
    assert {(r.record_id, r.remarks) for r in found.values()} == {(7, 'a "1, 2]')}
    kinds = {(r.field, r.json_type): r.occurrences for r in record_field_types(landed).collect()}
    assert ("_id", "string") not in kinds and kinds["remarks", "string"] == 7


def test_measures_of_any_size(spark):
    # Made-up measures beyond and below what an exact decimal holds.
    texts = ["1e25", "0.000000001", " 12.5 ", "1,204", "n/a", None]
    rounds = spark.createDataFrame([(i, *[t] * 4) for i, t in enumerate(texts)], "record_id long, " + ", ".join(
        f"{m} string" for m in MEASURES))
    found = {r.record_id: r.premium for r in coerce_measures(rounds).collect()}
    assert [found[i] for i in range(6)] == [1e25, 1e-9, 12.5, None, None, None]
