"""Jobs without reference SQL, checked against brute force, stated error bounds or held-out accuracy."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.audit import fact_profile
from starmart.plans.warehouse import warehouse_from_sources

MEASURES = reports.MEASURE_COLUMNS


def test_fact_profile_against_pandas(spark, sf0001):
    wh = warehouse_from_sources(spark, sf0001)
    prof = {(r.table_name, r.column_name): r for r in fact_profile(wh).collect()}
    for fact in ("hecho_servicios", "hecho_novedades"):
        pdf = wh[fact].toPandas()
        for col in pdf.columns:
            r = prof[(fact, col)]
            s = pdf[col].dropna()
            assert r.non_null == len(s)
            if col in ("es_prueba", "saved"):
                counts = s.astype(str).str.lower().value_counts() if col == "es_prueba" else s.astype(str).value_counts()
                top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
                assert (r.top, r.freq) == top
                continue
            x = s.astype(float).to_numpy()
            assert r.n_distinct == len(np.unique(x))
            assert math.isclose(r.mean, x.mean(), rel_tol=1e-9, abs_tol=1e-9)
            for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
                assert math.isclose(getattr(r, name), np.percentile(x, q), rel_tol=1e-12, abs_tol=1e-9)
            if len(x) > 1:
                assert math.isclose(r.stddev, x.std(ddof=1), rel_tol=1e-6, abs_tol=1e-9)


def test_approximate_percentiles_within_stated_rank_error(spark, sf001):
    wh = warehouse_from_sources(spark, sf001)
    pdf = wh["hecho_servicios"].select(*MEASURES.values()).toPandas()
    for r in reports.approx_duration_percentiles(wh).collect():
        vals = np.sort(pdf[MEASURES[r.measure]].dropna().to_numpy())
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in set(vals)
            ranks = np.nonzero(vals == v)[0]
            assert min(abs(ranks - p * n)) <= 0.01 * n + 1


def test_approximate_distinct_couriers_within_five_percent(spark, sf001):
    wh = warehouse_from_sources(spark, sf001)
    est = reports.approx_distinct_couriers_per_client(wh)
    exact = (wh["hecho_servicios"].join(wh["dim_ubicacion"].select("key_dim_ubicacion", "id_cliente"), "key_dim_ubicacion")
             .join(wh["dim_fecha"].select("key_dim_fecha", "year", "month"), "key_dim_fecha")
             .groupBy("id_cliente", "year", "month").agg(F.count_distinct("key_dim_mensajero").alias("exact")))
    both = est.join(exact, ["id_cliente", "year", "month"], "full").collect()
    assert both and all(r.couriers_est is not None and r.exact is not None for r in both)
    assert all(abs(r.couriers_est - r.exact) <= 0.05 * r.exact for r in both)
