"""Generated inputs against plain Python statements of the same rules.

All values are generated for the tests. Each property runs one Spark job
over many generated examples at once.
"""

import datetime as dt
import decimal
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from wardflow.functions import is_numeric, parse_date, whole_number
from wardflow.plans import curate as cu
from wardflow.plans import validate as va
from wardflow.schemas import FEEDS

NUMBER = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_whole(s):
    if s is None or not NUMBER.match(s):
        return None
    d = decimal.Decimal(s.strip())
    return float(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def py_date(s):
    if s is None:
        return None
    for pattern, layout in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
                            (r"^\d{2}-(%s)-\d{4}$" % "|".join(MONTHS), "%d-%b-%Y"),
                            (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pattern, s):
            try:
                return dt.datetime.strptime(s, layout).date()
            except ValueError:
                return None
    return None


def gen_number(rng):
    sign = rng.choice(["", "-", "+", " "])
    whole = str(rng.randint(0, 999))
    frac = rng.choice(["", "." + str(rng.randint(0, 99)).zfill(rng.randint(1, 3)), ".5", "."])
    exp = rng.choice(["", "", "e2", "E-1", "e+1"])
    junk = rng.choice(["", "", "", " ", "x", ",0", "$"])
    return rng.choice([sign + whole + frac + exp + junk, junk + whole, None, "abc"])


def gen_date(rng):
    y, m, d = rng.randint(1999, 2030), rng.randint(1, 13), rng.randint(0, 32)
    forms = [f"{y:04d}-{m:02d}-{d:02d}", f"{d:02d}-{MONTHS[(m - 1) % 12]}-{y:04d}",
             f"{m:02d}/{d:02d}/{y:04d}", f"{y}-{m}-{d}", f"{d:02d}-{MONTHS[(m - 1) % 12].upper()}-{y}",
             f" {y:04d}-{m:02d}-{d:02d}", "TBD", None]
    return rng.choice(forms)


def test_number_and_date_rules(spark):
    rng = random.Random(7)
    rows = [(gen_number(rng), gen_date(rng)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "n string, d string")
    got = df.select("n", "d", is_numeric("n").alias("ok"), whole_number("n").alias("w"),
                    parse_date("d").alias("pd")).collect()
    for r in got:
        assert r.ok == (py_whole(r.n) is not None), r.n
        assert r.w == py_whole(r.n), r.n
        assert r.pd == py_date(r.d), r.d


def _patient_batches(rng, n_patients=12, n_batches=6):
    base = dt.datetime(2025, 1, 6, 2, 0)
    cities = ["A", "B", None, "a", "A "]
    ages = ["30.0", "31", "abc", None, "30.5"]
    rows = []
    for b in range(n_batches):
        ts = base + dt.timedelta(days=7 * b)
        for _ in range(rng.randint(0, 10)):
            pid = rng.choice([f"P{rng.randint(1, n_patients)}", None])
            rows.append((pid, rng.choice(["Ann", "Bo", None]), rng.choice(["F", "M", None]),
                         rng.choice(ages), rng.choice(cities), ts, "f.csv"))
    return rows


def _key(t):
    return tuple((v is not None, v) for v in t)


def simulate(rows):
    """Apply the batches in order: upsert validated patients, then version
    the dimension on city and age."""
    batches = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            batches[r[5]].append(r)
    validated, dim = {}, []
    for ts in sorted(batches):
        best = {}
        for r in batches[ts]:
            if r[0] not in best or _key(r[1:5]) > _key(best[r[0]][1:5]):
                best[r[0]] = r
        for pid, r in best.items():
            old = validated.get(pid)
            age = py_whole(r[3])
            validated[pid] = dict(name=r[1] or "UNKNOWN", gender=old["gender"] if old else r[2],
                                  age=int(age) if age is not None else 0, city=r[4] or "UNKNOWN",
                                  load_ts=ts)
        for pid in best:
            v = validated[pid]
            cur = [d for d in dim if d["patient_id"] == pid and d["is_current"]]
            if not cur:
                dim.append(dict(patient_id=pid, name=v["name"], gender=v["gender"], age=v["age"],
                                city=v["city"], start_date=ts.date(), end_date=None,
                                is_current=True))
            elif (cur[0]["city"], cur[0]["age"]) != (v["city"], v["age"]):
                cur[0].update(end_date=ts.date(), is_current=False)
                dim.append(dict(patient_id=pid, name=v["name"], gender=v["gender"], age=v["age"],
                                city=v["city"], start_date=ts.date(), end_date=None,
                                is_current=True))
    return validated, dim


def test_patients_and_history_follow_the_batches(spark):
    for seed in range(5):
        rows = _patient_batches(random.Random(seed))
        raw = spark.createDataFrame(rows, FEEDS["patients"].raw_schema)
        validated, dim = simulate(rows)
        got_v = {r.patient_id: r.asDict() for r in va.clean_patients(raw).collect()}
        assert set(got_v) == set(validated)
        for pid, v in validated.items():
            g = got_v[pid]
            assert (g["name"], g["gender"], g["age"], g["city"], g["load_ts"]) == \
                (v["name"], v["gender"], v["age"], v["city"], v["load_ts"]), (seed, pid)
        got_d = sorted(tuple(r)[1:] for r in cu.dim_patient(raw).collect())
        want_d = sorted(tuple(d[k] for k in ("patient_id", "name", "gender", "age", "city",
                                             "start_date", "end_date", "is_current")) for d in dim)
        assert [tuple(map(str, t)) for t in got_d] == [tuple(map(str, t)) for t in want_d], seed
