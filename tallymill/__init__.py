"""Spark jobs for messy business data: sales, catalogues, sheets, file trees and digit scans."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers used in tasks are serialized with them. Executors then
# need only NumPy, pandas, PyArrow and PyYAML, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
