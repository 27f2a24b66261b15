from helpers import event_line

from quarry.operators import factorization as fz
from quarry.plans import events, graphs, itemsets, ratings
from quarry.sources import text


def test_ratings_text_last_row_wins(spark, tmp_path):
    # Made-up ratings file: a header, a re-rating and a zero.
    (tmp_path / "r.csv").write_text("user,item,rating\n1,1,4\n1,2,3\n1,1,2\n2,2,5\n2,2,0\n")
    cells = {(r.user_id, r.item_id): r.rating for r in fz.rating_cells(text.read_ratings(spark, str(tmp_path / "r.csv"))).collect()}
    assert cells == {(1, 1): 2.0, (1, 2): 3.0}


def test_edges_and_points_text(spark, tmp_path):
    (tmp_path / "e.txt").write_text("1 2\n  3\t4 \n\n5  6\n")
    assert sorted(tuple(r) for r in text.read_edges(spark, str(tmp_path / "e.txt")).collect()) == [(1, 2), (3, 4), (5, 6)]
    (tmp_path / "p.txt").write_text("1.5,2\n0,0\n")
    pts = [(r.x, r.y) for r in text.read_points(spark, str(tmp_path / "p.txt")).orderBy("point_id").collect()]
    assert pts == [(1.5, 2.0), (0.0, 0.0)]


def test_jobs_start_from_text(spark, tmp_path):
    # Made-up input files.
    (tmp_path / "basket_lines.txt").write_text("3,1,2\n2,1\n\n1,2,3\n")
    (tmp_path / "ratings.txt").write_text("user,item,rating\n1,1,4\n1,2,3\n2,2,5\n")
    (tmp_path / "links.txt").write_text("1 2\n2\t1\n1 2\n")
    (tmp_path / "event_lines.txt").write_text(f"{event_line('a', '1.5')}\n{event_line('A', '2.5')}\n")
    folder = str(tmp_path)
    found = itemsets.son_frequent_itemsets_job(spark, folder, f"{folder}/son", support="0.9").collect()
    assert sorted(tuple(r.itemset) for r in found) == [(1,), (1, 2), (2,)]
    lines = [line for part in sorted((tmp_path / "son" / "text").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == ["1", "2", "(1,2)"]
    assert ratings.als_factorisation_job(spark, folder, rank=2, iterations=1).count() == 1
    assert [round(r.score, 6) for r in graphs.pagerank_scores_job(spark, folder, rounds=2).collect()] == [0.5, 0.5]
    assert [tuple(r) for r in events.event_sum_average_job(spark, folder).collect()] == [("a", 4.0, 2.0)]
