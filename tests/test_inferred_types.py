"""Check that schema inference picks the narrowest type that fits each undeclared column. The files are synthetic."""

from termsight.plans import features, new_term
from termsight.sources.schemas import ASSIGNMENT_MEASURES, sanitize_column_names
from termsight.sources.store import TableStore
from tests.rows import collect_by_key

KEY_HEADER = "yrq,user_id,course_id"
ASSIGNMENT_HEADER = f"{KEY_HEADER},week,{','.join(ASSIGNMENT_MEASURES)}"


def write_files(directory, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_text(text)
    return str(directory)


def test_feed_schemas_are_merged_and_types_reinferred_on_rerun(
    spark, tmp_path, output_dir
):
    files = {
        "data-new-preds/page-views-1.csv": f"{KEY_HEADER},a.b`,Note,\n1,9223372036854775807,1,5,T,x\n1,x,1,rejected,no,",
        "data-new-preds/page-views-2.csv": f'note,a.b`,{KEY_HEADER},a.b`\n" say ""hi"" ","1,250",1,9223372036854775806,1,z',
        "data-new-preds/page-views-3.csv": f"{KEY_HEADER},unloaded\n1,2",
    }
    profile_df = new_term.infer_feed_tables(
        spark, "unused", output_dir, write_files(tmp_path / "bucket", files)
    )
    assert collect_by_key(
        profile_df,
        "column_name",
        "column_type n_files n_rows n_null n_distinct max_value",
    ) == {
        **dict.fromkeys(["yrq", "course_id"], ("bigint", 2, 2, 0, 1, 1)),
        "user_id": ("bigint", 2, 2, 0, 2, 2.0**63),
        "a.b`": ("double", 2, 2, 0, 2, 1250),
        "Note": ("boolean", 1, 2, 1, 1, None),
        "note": ("string", 1, 2, 1, 1, None),
    }
    store = TableStore(spark, output_dir)
    assert collect_by_key(
        store.read("inferred_page_views"), "user_id", "a.b` note"
    ) == {
        2**63 - 1: (5, None),
        2**63 - 2: (1250, 'say "hi"'),
    }
    assert collect_by_key(store.read("rejected_lines"), "line_no", "reason") == {
        3: "bad_key",
        2: "wrong_field_count",
    }

    new_files = {"data-new-preds/page-views-4.csv": f"{KEY_HEADER},a.b`\n1,1,1,8 pts"}
    new_term.infer_feed_tables(
        spark, "unused", output_dir, write_files(tmp_path / "bucket", new_files)
    )
    assert set(
        collect_by_key(store.read("inferred_page_views"), "user_id", "a.b`").values()
    ) == {"5", "1,250", "8 pts"}


def test_sanitized_column_names_are_unique():
    names = ["a-b", "a.b", "a_b", "A_B", "au002db", "é", "u00e9", "alone-here"]
    sanitized = sanitize_column_names(names)
    assert len({name.lower() for name in sanitized.values()}) == len(names)
    assert (sanitized["a_b"], sanitized["alone-here"]) == ("a_b", "alone_here")
