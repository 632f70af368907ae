import pytest

from tests import golden
from travel_analytics.sources.code_labels import CodeListError, extract_code_labels, read_label_file


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_golden_label_file(spark):
    labels = extract_code_labels(golden.label_lines(spark))
    assert _rows(labels) == golden.EXPECTED_LABELS
    assert labels.count() == 19


def test_tabs_and_crlf_give_same_rows(spark):
    text = golden.LABEL_TEXT.replace("   ", "\t").replace("\n", "\r\n")
    labels = extract_code_labels(golden.label_lines(spark, text))
    assert _rows(labels) == golden.EXPECTED_LABELS


def test_read_from_text_file(spark, workdir):
    path = f"{workdir}/labels.txt"
    with open(path, "w") as f:
        f.write(golden.LABEL_TEXT)
    assert _rows(extract_code_labels(read_label_file(spark, path))) == golden.EXPECTED_LABELS


def test_missing_section_raises(spark):
    with pytest.raises(CodeListError, match="i94addrl"):
        extract_code_labels(golden.label_lines(spark, golden.LABEL_TEXT.replace("i94addrl", "i94adrl")))


def test_missing_terminator_raises(spark):
    text = golden.LABEL_TEXT[: golden.LABEL_TEXT.rindex(";")]
    with pytest.raises(CodeListError, match="I94VISA"):
        extract_code_labels(golden.label_lines(spark, text))


def test_section_name_anywhere_and_terminator_on_same_line(spark):
    # Made-up lines: the name appears mid-line, and another section closes on its own line.
    text = "junk before i94cntyl rest skipped\n 7 = 'SEVEN'\n 8 = 'EIGHT' ; tail\nvalue i94prtl ;\n"
    labels = extract_code_labels(golden.label_lines(spark, text), sections=("i94cntyl", "i94prtl"))
    assert _rows(labels) == {("i94cntyl", "7", "SEVEN"), ("i94cntyl", "8", "EIGHT")}


def test_real_code_list_sections(spark, data_root):
    from travel_analytics.sources.tables import label_lines

    labels = extract_code_labels(label_lines(spark, f"{data_root}/sf0.001"))
    counts = {r["section"]: r["count"] for r in labels.groupBy("section").count().collect()}
    assert set(counts) == {"i94cntyl", "i94prtl", "i94model", "i94addrl", "I94VISA"}
    assert counts["I94VISA"] == 3
    dupes = labels.groupBy("section", "code").count().where("count > 1").count()
    assert dupes == 0
