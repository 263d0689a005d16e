from clickweave.__main__ import jobs, main


def test_cli_lists_and_runs_jobs(spark, tables, capsys):
    known = jobs()
    assert {"daily_city_top_videos", "traffic_counters_stream", "flower_train_model"} <= set(known)
    main(["word_count", tables, "--rows", "2"])
    out = capsys.readouterr().out
    assert "|word" in out and "only showing top 2 rows" in out
