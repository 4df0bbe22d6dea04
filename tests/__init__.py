import os

# Spark already uses every core, so limit NumPy to one thread to avoid oversubscription.
os.environ.setdefault("OMP_NUM_THREADS", "1")
