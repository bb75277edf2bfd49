import os

# NumPy's BLAS threads contend with Spark for CPU cores, which can make a small linear solve take seconds.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
