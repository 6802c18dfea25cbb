"""Default settings shared across jobs."""

# All randomness depends only on this seed and the row keys, never on row order or partitioning.
SEED = 20

# Sentence embedding dimension, and the maximum number of tokens an encoder reads per message.
VECTOR_WIDTH = 768
MAX_TOKENS = 384

# Ground-truth labels in class order: class 0 is legitimate mail, class 1 is spam.
LABELS = ("ham", "spam")

# Classifier architecture: the input dimension, then the number of units in each dense layer.
LAYER_WIDTHS = (VECTOR_WIDTH, 512, 256, 128, 64, 32, 16, 8, 4, 2)

# Training and evaluation.
EPOCHS = 15
BATCH_SIZE = 32
LEARNING_RATE = 0.0015
TEST_SHARE = 0.2

# ``scaled_loss`` is the sum of an epoch's mean batch losses divided by this constant, regardless of batch count.
LOSS_SCALE = 2000

# Cluster-based labelling. The neighbour count includes the vector itself.
NEIGHBOURS = 10
CLUSTERS = 12
RESTARTS = 30
