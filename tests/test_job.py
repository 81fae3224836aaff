"""The report job as a program, run in its own process on made-up deliveries."""

from __future__ import annotations

import gzip
import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import yaml

REPO = Path(__file__).resolve().parents[1]
HEADER = "order_id;product;unit_price;quantity;created_at;state;customer_id"


def _run(settings: Path) -> tuple[int, dict]:
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join(filter(None, [str(REPO), env.get("PYTHONPATH")]))
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 "
        f"--conf spark.checkpoint.dir={settings.parent / 'checkpoints'} pyspark-shell"
    )
    done = subprocess.run([sys.executable, "-m", "orderpay.job", "--settings", str(settings)],
                          cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    status = [line for line in done.stdout.splitlines() if line.startswith("{")]
    return done.returncode, json.loads(status[-1])


def test_job_writes_the_sorted_report(tmp_path):
    # Made-up deliveries: one good order file, one with a malformed price, and payments.
    orders = tmp_path / "landing" / "orders"
    payments = tmp_path / "landing" / "payments"
    orders.mkdir(parents=True)
    payments.mkdir(parents=True)
    (orders / "a.csv").write_text("\n".join([
        HEADER,
        "o1;Caneca;10.00;2;2025-02-01 10:00:00;SP;1",
        "o2;Mesa;5.50;1;2025-12-31 23:59:59;MG;2",
        "o3;Mesa;5.50;1;2024-12-31 23:59:59;MG;3",
    ]) + "\n", encoding="utf-8")
    (orders / "b.csv.gz").write_bytes(gzip.compress("\n".join([
        HEADER, "o4;Caneca;1,00;2;2025-02-01 10:00:00;SP;1"]).encode("utf-8")))

    def pay(order_id, method, approved=False, fraud=False):
        return json.dumps({"order_id": order_id, "payment_method": method, "amount": 1.0,
                           "approved": approved, "processed_at": "2026-01-02T00:00:00Z",
                           "fraud_check": {"is_fraud": fraud, "score": 0.1}})

    (payments / "p.json").write_text("\n".join([
        pay("o1", "PIX"), pay("o1", "PIX"), pay("o2", "BANK_SLIP"), pay("o3", "PIX"),
        pay("o4", "PIX"), pay("o1", "CREDIT_CARD", approved=True), '{"order_id":"o2",',
    ]) + "\n", encoding="utf-8")
    output = tmp_path / "report"
    settings = tmp_path / "settings.yaml"
    settings.write_text(yaml.safe_dump({
        "paths": {"orders": str(orders), "payments": str(payments), "output": str(output)},
        "filters": {"year": 2025, "approved": False, "fraud": False},
    }), encoding="utf-8")
    code, status = _run(settings)
    assert (code, status) == (0, {"succeeded": True, "row_count": 3, "exit_code": 0})
    rows = [r for part in sorted(output.glob("part-*.parquet")) for r in pq.read_table(part).to_pylist()]
    assert [(r["state"], r["payment_method"], r["order_id"], r["total_amount"]) for r in rows] == [
        ("MG", "BANK_SLIP", "o2", 5.5), ("SP", "PIX", "o1", 20.0), ("SP", "PIX", "o1", 20.0)]


def test_job_refuses_incomplete_settings_without_spark(tmp_path):
    settings = tmp_path / "settings.yaml"
    settings.write_text(yaml.safe_dump({"paths": {"orders": "x"}}), encoding="utf-8")
    done = subprocess.run([sys.executable, "-m", "orderpay.job", "--settings", str(settings)],
                          cwd=REPO, capture_output=True, text=True, timeout=120)
    assert done.returncode == 1
    assert json.loads(done.stdout.strip().splitlines()[-1]) == {
        "succeeded": False, "row_count": None, "exit_code": 1}
