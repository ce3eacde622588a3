"""goalpath: clickstream conversion-driver analytics on Spark.

Given page views and clicks, a segment and a goal, goalpath builds cohorts,
scores every action at every frequency threshold (Matthews correlation,
chi-squared, lift and related measures), ranks the strongest drivers and
drills down to the events and visitors behind them.  It also loads visit
files and tracking-pixel hits, derives hit counters and visits, builds
transition graphs and exit rates, and overlays scores on stored pages.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions run inside tasks (page parsing, stream state) travel with
# the task by value, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
