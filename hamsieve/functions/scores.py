"""Column expressions that derive predictions, losses and verdict labels from the classifier's two logits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels for ham (class 0) and spam, in verdict files and on the live feed.
FILE_VERDICT_LABELS = ("not spam", "spam")
FEED_VERDICT_LABELS = ("This is not a spam", "This is a spam")


def predicted_class(logits: Column) -> Column:
    """Return the argmax of the logits, breaking ties by lowest index."""
    return F.array_position(logits, F.array_max(logits)) - 1


def margin(logits: Column) -> Column:
    """Return the spam logit minus the ham logit."""
    return logits[1] - logits[0]


def spam_probability(logits: Column) -> Column:
    return 1 / (1 + F.exp(-margin(logits)))


def cross_entropy(logits: Column, label_id: Column) -> Column:
    """Compute per-example cross-entropy in nats, in a numerically stable form that avoids overflow on large logits."""
    wrong_class_margin = F.when(label_id == 0, margin(logits)).when(
        label_id == 1, -margin(logits)
    )
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_margin))
    )


def verdict(
    prediction: Column, labels: tuple[str, str] = FILE_VERDICT_LABELS
) -> Column:
    ham_label, spam_label = labels
    return F.when(prediction == 0, ham_label).when(prediction != 0, spam_label)


def format_verdict_line(prediction: Column, text: Column) -> Column:
    """Format a verdict file line as ``<verdict>, <text>``, leaving the text unchanged."""
    return F.concat(verdict(prediction), F.lit(", "), text)


def parse_verdict_line(line: Column) -> tuple[Column, Column]:
    """Parse a line produced by ``format_verdict_line`` into its prediction and text."""
    label = F.substring_index(line, ", ", 1)
    return F.array_position(F.lit(list(FILE_VERDICT_LABELS)), label) - 1, F.substr(
        line, F.length(label) + 3
    )
