"""DuckDB SQL fragments shared by the ``..._SQL`` reference queries."""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\pZ"

_CASED_CHARS = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE_CHARS = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{2019}"

CORPORA = """corpora AS (
    SELECT 'mail' AS corpus, row_id, label, text FROM mail_corpus
    UNION ALL SELECT 'sms', row_id, v1, v2 FROM sms_corpus)"""

LABELLED = f"""{CORPORA}, labelled AS (
    SELECT *, (label = 'spam')::BIGINT AS label_id FROM corpora
    WHERE label IN ('ham', 'spam') AND text IS NOT NULL)"""

IS_VALID_EMBEDDING = "(len(embedding) = 768 AND len(list_filter(embedding, lambda x: isfinite(x))) = 768)"

EXAMPLES = f"""examples AS (
    SELECT example_id, (label = 'spam')::BIGINT AS label_id, embedding FROM sentence_vectors
    WHERE {IS_VALID_EMBEDDING} AND label IN ('ham', 'spam'))"""

LINES = r"""pieces AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r\n|[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS parts
    FROM text_files
), lines AS (
    SELECT file_id, line_no, text
    FROM (SELECT file_id, len(parts) AS n, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS text
          FROM pieces)
    WHERE line_no < n OR text <> '')"""

CONFUSION_COUNTS = """count(*) FILTER (label_id = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label_id = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label_id = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label_id = 1 AND prediction = 1) AS tp"""

METRICS = """100 * (tn + tp) // nullif(tn + fp + fn + tp, 0) AS accuracy_pct,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f1"""

LOSS = """greatest(logit_0, logit_1) + ln(1 + exp(-abs(logit_0 - logit_1)))
    - CASE WHEN label_id = 1 THEN logit_1 ELSE logit_0 END"""


def lower(text: str) -> str:
    """Lowercase ``text``. DuckDB maps single characters only, so dotted I and final sigma are replaced first."""
    sigma_pattern = f"([{_CASED_CHARS}][{_CASE_IGNORABLE_CHARS}]*)Σ([{_CASE_IGNORABLE_CHARS}]*(?:[^{_CASED_CHARS}{_CASE_IGNORABLE_CHARS}]|$))"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '{sigma_pattern}', '\1ς\2', 'g'))"


def tokens(text: str) -> str:
    return rf"regexp_extract_all({text}, '[\pL\pN]+|[^{WHITESPACE_CHARS}]')"


def remove_numbers(text: str) -> str:
    return rf"regexp_replace({text}, '\p{{Nd}}+', ' ', 'g')"


def remove_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def remove_single_letters(text: str) -> str:
    return f"regexp_replace({text}, '[{WHITESPACE_CHARS}]+[a-zA-Z][{WHITESPACE_CHARS}]+', ' ', 'g')"


def _explode_tokens(source: str) -> str:
    return f"""SELECT text, generate_subscripts(parts, 1) AS token_no, unnest(parts) AS token
        FROM (SELECT DISTINCT text, {tokens("text")} AS parts FROM {source})"""


def _join_tokens(name: str, source: str, tokens_sql: str) -> str:
    return f"""{name} AS (
    SELECT {source}.* REPLACE (CASE WHEN text IS NOT NULL THEN coalesce(joined, '') END AS text)
    FROM {source} LEFT JOIN (
        SELECT text, string_agg(token, ' ' ORDER BY token_no) AS joined FROM ({tokens_sql}) GROUP BY text
    ) USING (text))"""


def remove_stop_words(name: str, source: str) -> str:
    """Build the CTE ``name``, which removes stop words from the ``text`` column of ``source``."""
    filtered_sql = f"SELECT * FROM ({_explode_tokens(source)}) WHERE token NOT IN (SELECT word FROM stop_words)"
    return _join_tokens(name, source, filtered_sql)


def lemmatize(name: str, source: str) -> str:
    """Build the CTE ``name``, which lemmatizes each token in the ``text`` column of ``source``."""
    lemmas_sql = f"""
        WITH words AS ({_explode_tokens(source)}),
        forms AS (SELECT DISTINCT token FROM words),
        endings(ending, base) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
            ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
        candidates AS (
            SELECT token, token AS lemma FROM forms
            UNION SELECT token, lemma FROM forms JOIN noun_exceptions ON token = word_form
            UNION SELECT token, left(token, length(token) - length(ending)) || base
            FROM forms JOIN endings ON ends_with(token, ending)
            WHERE token NOT IN (SELECT word_form FROM noun_exceptions)),
        best AS (
            SELECT token, first(lemma ORDER BY length(lemma), lemma <> token, lemma) AS lemma
            FROM candidates WHERE lemma IN (SELECT lemma FROM noun_lexicon) GROUP BY token)
        SELECT text, token_no, coalesce(lemma, token) AS token FROM words LEFT JOIN best USING (token)"""
    return _join_tokens(name, source, lemmas_sql)


def clean_text(name: str, source: str) -> str:
    """Build the CTE ``name``, which applies all six cleaning steps to the ``text`` column of ``source``."""
    normalized_text = remove_punctuation(remove_numbers(lower("text")))
    return f"""{name}_bare AS (SELECT * REPLACE ({normalized_text} AS text) FROM {source}),
{remove_stop_words(f"{name}_content", f"{name}_bare")},
{name}_words AS (SELECT * REPLACE ({remove_single_letters("text")} AS text) FROM {name}_content),
{lemmatize(name, f"{name}_words")}"""


def text_vectors(source: str) -> str:
    """Build the CTE ``text_vectors(text_no, text, embedding)`` for the distinct texts in ``source``."""
    return f"""texts AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_no
    FROM (SELECT DISTINCT text FROM {source} WHERE text IS NOT NULL)
), text_tokens AS (
    SELECT text_no, token, count(*) AS n
    FROM (SELECT text_no, unnest({tokens(lower("text"))}[1:384]) AS token FROM texts) GROUP BY ALL
), components AS (
    SELECT token, generate_subscripts(token_vector, 1) AS i, unnest(token_vector)::DOUBLE AS x
    FROM encoder_tokens
), sums AS (
    SELECT text_no, list(total ORDER BY i) AS totals, sqrt(sum(total * total)) AS norm
    FROM (SELECT text_no, i, sum(n * x) AS total FROM text_tokens JOIN components USING (token) GROUP BY ALL)
    GROUP BY text_no
), text_vectors AS (
    SELECT text_no, text, CASE WHEN norm > 0 THEN list_transform(totals, lambda x: (x / norm)::FLOAT)
                               ELSE list_resize([]::FLOAT[], 768, 0) END AS embedding
    FROM texts LEFT JOIN sums USING (text_no))"""


def logits(name: str, source: str, key: str, model_names: str) -> str:
    """Build the CTE ``name(model_name, <key>, logit_0, logit_1, prediction)`` for the given model names."""
    ctes = [f"""units AS (
    SELECT model_name, layer, unit, bias::DOUBLE AS bias, weights::DOUBLE[] AS weights
    FROM model_weights WHERE model_name IN ({model_names})
), inputs_0 AS (
    SELECT model_name, {key}, embedding::DOUBLE[] AS x
    FROM {source}, (SELECT DISTINCT model_name FROM units))"""]
    for layer in range(9):
        linear_expr = "bias + list_dot_product(weights, x)"
        ctes.append(
            f"""inputs_{layer + 1} AS (
    SELECT model_name, {key}, list({linear_expr if layer == 8 else f"greatest({linear_expr}, 0)"} ORDER BY unit) AS x
    FROM inputs_{layer} JOIN units USING (model_name) WHERE layer = {layer} GROUP BY ALL)"""
        )
    return f"""{", ".join(ctes)}, {name} AS (
    SELECT model_name, {key}, x[1] AS logit_0, x[2] AS logit_1, (x[2] > x[1])::BIGINT AS prediction
    FROM inputs_9)"""


def example_scores(source: str, model_names: str) -> str:
    """Build the CTE ``scores``, keyed by model and ``example_id``. All vectors in ``source`` must be valid."""
    return logits("scores", source, "example_id", model_names)


def text_scores(source: str, model_names: str) -> str:
    """Build the CTE ``scores``, keyed by model and ``text``, for the distinct texts in ``source``."""
    return f"""{text_vectors(source)}, {logits("numbered", "text_vectors", "text_no", model_names)},
scores AS (SELECT * FROM texts JOIN numbered USING (text_no))"""
