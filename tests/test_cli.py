from tributary.__main__ import available_jobs, main


def test_lists_and_runs_jobs(spark, data_dir, capsys):
    jobs = available_jobs()
    assert "weblogs.top_clients" in jobs and "streams.popular_places" in jobs
    # The session already exists, so keep its shuffle width for the other tests.
    width = spark.conf.get("spark.sql.shuffle.partitions")
    main(["persons.persons_by_age", data_dir, "--master", "local[2]", "--rows", "3", "--partitions", width])
    assert "cnt" in capsys.readouterr().out
