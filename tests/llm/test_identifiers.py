"""The random-string model tells invented keys from identifiers that it was not trained on."""

import random
import string
import uuid

from salescope.llm import secrets_scan

WORDS = "annual report summary quarterly overview release notes server monitor schedule maximum retry timeout default value".split()


def test_identifiers_are_not_random(spark, sf001):
    rng = random.Random(6)

    def words():
        return [rng.choice(WORDS) for _ in range(4)]

    def key(letters, size):  # an invented credential
        return "".join(rng.choice(letters) for _ in range(size))

    date = [f"{rng.randint(1990, 2030)}/{rng.randint(1, 12):02d}/{rng.randint(1, 28):02d}" for _ in range(100)]
    ordinary = {
        "uuid": [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(100)],
        "path": [f"/{d}/{'-'.join(words())}" for d in date],
        "time": [f"{d.replace('/', '-')}T{rng.randint(10, 23)}-{rng.randint(10, 59)}-00-000" for d in date],
        "constant": ["_".join(words()).upper() for _ in range(100)],
    }
    keys = [key(string.ascii_letters + string.digits, 24) for _ in range(200)] + [key(string.ascii_uppercase + string.digits, 32) for _ in range(100)]
    kinds = [(kind, value) for kind, values in ordinary.items() for value in values] + [("key", k) for k in keys]
    ratios = secrets_scan.train(secrets_scan.labelled_samples(spark.read.parquet(f"{sf001}/documents.parquet")))
    rows = spark.createDataFrame([(i, value) for i, (_, value) in enumerate(kinds)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id for r in secrets_scan.find_secrets(rows, ratios).collect() if any(s.kind == 3 for s in r.spans)}
    for kind in ordinary:
        ids = [i for i, (k, _) in enumerate(kinds) if k == kind]
        assert len(found.intersection(ids)) < 0.05 * len(ids), kind
    ids = [i for i, (k, _) in enumerate(kinds) if k == "key"]
    assert len(found.intersection(ids)) >= 0.95 * len(ids)
