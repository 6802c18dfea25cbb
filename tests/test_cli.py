"""End-to-end CLI tests, from raw input files to predictions."""

from __future__ import annotations

import pytest

from hamsieve.cli import main


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    def run_command(command: str) -> str:
        paths = {"data": small_dir, "tmp": tmp_path}
        model_args = "--model {data}/model_weights.parquet --checkpoint rev2"
        encoder_args = (
            "--token-vectors {data}/encoder_tokens.parquet --dictionaries {data}"
        )
        args = (
            command.replace("RELEASED", model_args)
            .replace("ENCODER", encoder_args)
            .split()
        )
        main([arg.format(**paths) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("ham, spam", [("ham", "spam"), ("0", "1")])
def test_train_on_raw_csv_then_score_raw_file(run, tmp_path, ham, spam):
    label_args = (
        "" if ham == "ham" else f"--negative-label {ham} --positive-label {spam}"
    )
    # Synthetic messages. The first record is spam, which must not invert the predicted labels.
    record_groups = (
        f"{spam},win a free £{i} prize\n{ham},see you at dinner {i}\n{ham},notes {i}\n"
        for i in range(40)
    )
    records = "".join(record_groups)
    (tmp_path / "export.csv").write_bytes(f"label,text\n{records}".encode("latin-1"))
    (tmp_path / "new.txt").write_text("a free prize\nsee you at dinner\n")

    train_command = "train --input {tmp}/export.csv --output {tmp}/model --hashing --epochs 4 --split-first "
    assert "100" in run(train_command + label_args)
    assert "output_" in run(
        "score --input {tmp}/new.txt --model {tmp}/model --output {tmp}/out --hashing"
    )
    output = "".join(
        part.read_text() for part in sorted(tmp_path.glob("out/*/file_id=*/part-*"))
    )
    assert output == "spam, a free prize\nnot spam, see you at dinner\n"
    with pytest.raises(SystemExit, match="encoder.kind was 'hashing'"):
        run(
            "score --input {tmp}/new.txt --model {tmp}/model --output {tmp}/out ENCODER"
        )


@pytest.mark.parametrize(
    "command, shown",
    [
        ("check-csv --input {data}/csv_files.parquet", "mail"),
        ("check-weights --input {data}/model_weights.parquet", "rev3"),
        (
            "rescore --input {data}/message_feed.parquet --output {tmp} RELEASED ENCODER",
            "n_scored",
        ),
        (
            "label --input {data}/csv_files.parquet --output {tmp} --clusters 3 --restarts 2 ENCODER",
            "accuracy",
        ),
        (
            "label-lines --input {data}/text_files.parquet --output {tmp} --hashing --cleaning none",
            "cluster",
        ),
        (
            "stream-score --input {data}/message_feed.parquet --output {tmp} RELEASED ENCODER",
            "This is not a spam",
        ),
        (
            "stream-metrics --input {data}/sentence_vectors.parquet --output {tmp} RELEASED",
            "rev2",
        ),
        (
            "stream-vectors --input {data}/mail_corpus.parquet --output {tmp} --hashing --cleaning basic",
            "cleaned",
        ),
        (
            "train-and-label --input {data}/mail_corpus.parquet --key row_id --output {tmp} --epochs 1"
            " --transformer {data}/transformer_files.parquet",
            "accuracy_pct",
        ),
        (
            "stream-vectors --input {data}/mail_corpus.parquet --output {tmp} ENCODER",
            "embedding",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_print_results(run, command, shown):
    assert shown in run(command)


def test_train_on_vectors_then_fine_tune(run, tmp_path):
    run(
        "train-on-vectors --input {data}/sentence_vectors.parquet --output {tmp} --epochs 1"
    )
    run(
        "fine-tune --input {data}/sentence_vectors.parquet --model {tmp} --output {tmp} --name tuned --epochs 1"
    )
    assert '"tuned"' in (tmp_path / "version=2" / "settings.json").read_text()
    assert '"spam"' in (tmp_path / "version=1" / "settings.json").read_text()


def test_find_clusters_then_stream_labels(run):
    run("find-clusters --input {data}/sentence_vectors.parquet --output {tmp}/centres")
    stdout = run(
        "stream-labels --input {data}/message_feed.parquet --centres {tmp}/centres --output {tmp}/out ENCODER"
    )
    assert "cluster" in stdout


def test_compacts_upserted_predictions_to_plain_parquet(run):
    run(
        "stream-upsert --input {data}/message_feed.parquet --output {tmp}/current RELEASED ENCODER"
    )
    assert "deliveries" in run("compact --input {tmp}/current --output {tmp}/plain")


def test_cleaning_without_dictionaries_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("label --input {tmp} --output {tmp} --hashing")
