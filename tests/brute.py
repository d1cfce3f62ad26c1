"""Plain-Python versions of queries, written for clarity, to check the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import math

import duckdb
import pandas as pd


def table(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    df = con.execute(f"select * from read_parquet('{tables_dir}/{name}.parquet')").df()
    def clean(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    return [{k: clean(v) for k, v in rec.items()} for rec in df.to_dict("records")]


def _no_dups(pairs):
    return dict(pairs)


def canonical_hash(body: str) -> str | None:
    try:
        value = json.loads(body, object_pairs_hook=_no_dups)
    except (ValueError, TypeError):
        return None
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def stamp(responses, objects, runs):
    """Run id per response id, by scanning every owner's runs."""
    out = {}
    for r in responses:
        owners = {o["pipeline_id"] for o in objects
                  if o["base_name"] is not None and o["base_name"].lower() == r["object_name"].lower()}
        cands = [u for u in runs if u["pipeline_id"] in owners and u["started"] is not None
                 and u["started"] <= r["received_at"]]
        best = max(cands, key=lambda u: (u["started"], u["id"])) if cands else None
        ok = best is not None and (best["finished"] is None or best["finished"] > r["received_at"])
        out[r["response_id"]] = best["id"] if ok else None
    return out


def key_paths(value, prefix=""):
    """Distinct key paths of one parsed JSON value."""
    found = set()
    if isinstance(value, dict):
        for k, v in value.items():
            p = k if prefix == "" else f"{prefix}.{k}"
            found.add(p + "[]" if isinstance(v, list) else p)
            found |= key_paths(v, p)
    elif isinstance(value, list):
        for v in value:
            found |= key_paths(v, prefix + "[]")
    return found


def backfill(landed, runs, ledger, object_name):
    """Promotion replayed one run at a time, as a loop."""
    started = {u["id"]: u["started"] for u in runs}
    seen = {row["hash"] for row in ledger if row["base_object_name"] == object_name}
    size = sum(1 for row in ledger if row["base_object_name"] == object_name)
    out = {}
    for run in sorted({row["_run_id"] for row in landed}, key=lambda r: (started[r], r)):
        new = {row["_hash"] for row in landed if row["_run_id"] == run} - seen
        seen |= new
        size += len(new)
        out[run] = (len(new), size)
    return out


def landed(tables_dir: str) -> list[dict]:
    """Responses that land: valid JSON with a run stamped on them."""
    responses = table(tables_dir, "quote_responses")
    runs = stamp(responses, table(tables_dir, "pipeline_objects"), table(tables_dir, "pipeline_runs"))
    out = []
    for r in responses:
        h = canonical_hash(r["body"])
        if h is not None and runs[r["response_id"]] is not None:
            out.append({"landing_id": r["response_id"], "raw_data": r["body"], "_hash": h,
                        "_landing_timestamp": r["received_at"], "_run_id": runs[r["response_id"]],
                        "object_name": r["object_name"]})
    return out


def first_per_hash(rows: list[dict]) -> dict[str, dict]:
    best = {}
    for r in rows:
        k = (r["_landing_timestamp"], r["landing_id"])
        if r["_hash"] not in best or k < (best[r["_hash"]]["_landing_timestamp"], best[r["_hash"]]["landing_id"]):
            best[r["_hash"]] = r
    return best


def latest_runs(runs: list[dict]) -> dict[int, dict]:
    out = {}
    for u in runs:
        k = (u["started"] is None, u["started"] or 0, u["id"])
        cur = out.get(u["pipeline_id"])
        if cur is None or k > (cur["started"] is None, cur["started"] or 0, cur["id"]):
            out[u["pipeline_id"]] = u
    return out
