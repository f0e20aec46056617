import random

from rentlens.llm import fixity

SCHEMA = "archive string, offset long, record binary"


def test_damage_is_located_exactly(frame, monkeypatch):
    monkeypatch.setattr(fixity, "LEAF_RANGE", 1000)
    monkeypatch.setattr(fixity, "FANOUT", 4)
    rng = random.Random(7)
    primary, replica, expected = {}, {}, set()
    for archive in "abc":
        offset = 0
        for _ in range(300):
            record = rng.randbytes(rng.randint(1, 400))
            luck = rng.random() if archive != "b" else 1
            primary[archive, offset] = record
            if luck < 0.02:
                expected.add((archive, offset, "missing"))
            elif luck < 0.05:
                replica[archive, offset] = record[:-1] + bytes([record[-1] ^ 1])
                expected.add((archive, offset, "changed"))
            else:
                replica[archive, offset] = record
            offset += len(record)
    replica["c", 10**7] = b"late"
    replica["new", 0] = b"x"
    expected |= {("c", 10**7, "extra"), ("new", 0, "extra")}
    tables = [frame([(*key, bytearray(value)) for key, value in t.items()], SCHEMA) for t in (primary, replica)]
    assert {tuple(r)[:3] for r in fixity.audit(*tables).collect()} == expected
    assert fixity.audit(tables[0], tables[0]).collect() == []


def test_odd_rows(frame):
    rows = [(None, None, None), ("a", 0, bytearray(b"x")), ("a", 0, bytearray(b"x")), ("a", 5, bytearray())]
    odd, once = frame(rows, SCHEMA).selectExpr("*", "1 as hash", "2 as place"), frame(rows[:2] + rows[3:], SCHEMA)
    assert fixity.audit(odd, odd).collect() == []
    assert [tuple(r)[:3] for r in fixity.audit(odd, once).collect()] == [("a", 0, "changed")]
    assert [tuple(r)[:3] for r in fixity.audit(odd.limit(0), frame(rows[:1], SCHEMA)).collect()] == [("", -1, "extra")]
    assert fixity.audit(odd.limit(0), odd.limit(0)).collect() == []
