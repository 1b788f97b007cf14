from fairvalue.llm.fixity import audit_replicas


def test_damage_is_located(spark):
    rows = [(f"a{k % 3}", 100 * k, f"record {k}", "?") for k in range(400)] + [("a0", 0, "record 0", "?"), (None, 5, None, "?"), ("b", None, "", "?")]
    schema = "archive string, offset long, record string, node string"
    records = spark.createDataFrame(rows, schema)
    assert audit_replicas(records, records, 500).count() == 0
    assert audit_replicas(records.limit(0), records.limit(0)).count() == 0
    damaged = [r for r in rows if r[1] != 700]
    damaged[30] = (*damaged[30][:2], "Record", "?")
    damaged += [("a1", 10**7, "new", "?"), ("c", 1, None, "?")]
    got = audit_replicas(records, spark.createDataFrame(damaged, schema), 500).select("archive", "offset", "status").collect()
    assert sorted(map(tuple, got)) == sorted([(*damaged[30][:2], "changed"), ("a1", 700, "missing"),
                                              ("a1", 10**7, "extra"), ("c", 1, "extra")])
