import random


from greenwatch.operators import tiles as ti


def test_region_tiles_parse(spark):
    layout = spark.createDataFrame([("31|Eastern Jura", 1, 4), ("36|Gruyère", 3, 3), ("43|Lake Zurich\nRegion ", 2, 7)],
                                   "tile_id string, row int, col int")
    rows = {r["code"]: r for r in ti.region_tiles(layout).collect()}
    assert rows[31]["name"] == "Eastern Jura" and (rows[31]["row"], rows[31]["col"]) == (1, 4)
    assert rows[36]["name"] == "Gruyère"
    assert rows[43]["name"] == "Lake Zurich Region"
    regions = spark.createDataFrame([(31,), (99,)], "region bigint")
    labels = {r["region"]: (r["label"], r["on_map"]) for r in ti.region_labels(regions, ti.region_tiles(layout)).collect()}
    assert labels == {31: ("Eastern Jura", True), 99: ("", False)}


def brute_force_clusters(cells):
    """Connected components of edge-adjacent cells by breadth-first search."""
    where = {(r, c): code for code, r, c in cells}
    seen, out = set(), {}
    for code, r, c in cells:
        if code in seen:
            continue
        group, todo = [], [(r, c)]
        while todo:
            cell = todo.pop()
            if cell not in where or where[cell] in seen:
                continue
            seen.add(where[cell])
            group.append(where[cell])
            todo += [(cell[0] + 1, cell[1]), (cell[0] - 1, cell[1]), (cell[0], cell[1] + 1), (cell[0], cell[1] - 1)]
        for g in group:
            out[g] = (min(group), len(group))
    return out


def test_drought_clusters_match_search(spark):
    rng = random.Random(7)
    cells = [(100 + i * 11 + j, i, j) for i in range(8) for j in range(9)]
    rows = [(code, r, c, rng.choice([1, 2, 3, 4, 5, None])) for code, r, c in cells]
    rng.shuffle(rows)
    latest = spark.createDataFrame(rows, "code bigint, row int, col int, class_rank int")
    got = {r["code"]: (r["cluster_id"], r["cluster_size"]) for r in ti.drought_tile_clusters(latest).collect()}
    dry = [(code, r, c) for code, r, c, k in rows if k in (1, 2)]
    assert got == brute_force_clusters(dry)


def test_latest_class_keeps_all_tiles(spark):
    tiles = spark.createDataFrame([(1, "A", 1, 1), (2, "B", 1, 2)], "code bigint, name string, row int, col int")
    weekly = spark.createDataFrame([(1, 10, 55.0), (1, 12, None), (1, 11, 85.0), (7, 3, 1.0)],
                                   "region bigint, week_of_year int, vhi double")
    rows = {r["code"]: r for r in ti.tile_latest_class(tiles, weekly).collect()}
    assert (rows[1]["latest_week"], rows[1]["vhi"], rows[1]["vhi_class"], rows[1]["class_rank"]) == (11, 85.0, "Very healthy", 5)
    assert rows[2]["latest_week"] is None and rows[2]["vhi_class"] is None


def test_layout_from_text_file(spark):
    import tempfile

    from greenwatch.sources.layout import read_layout_file

    # A made-up layout file with notes after the table.
    text = "ID,row,col\n7|Alpha Vale,1,2\n8|Gruyère, Upper Flats,2,3\n\nnotes <- list(a = 1, b = 2)\npreview(notes)\n"
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/layout.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r["code"]: (r["name"], r["row"], r["col"]) for r in ti.region_tiles(read_layout_file(spark, path)).collect()}
    assert rows == {7: ("Alpha Vale", 1, 2), 8: ("Gruyère, Upper Flats", 2, 3)}
