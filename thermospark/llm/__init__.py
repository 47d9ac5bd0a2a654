"""Operations on text, pages and vectors for preparing language-model training data.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to the tables of one folder. The code that runs in Python workers is sent
with each job, so executors need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
