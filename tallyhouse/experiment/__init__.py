"""Geo experiment that measures the sales lift from advertising and the return on ad spend.

Cities (`gma`) are randomly assigned to a control arm or a test arm, and the test arm is shown ads
starting on the cutoff date.
"""

from datetime import date

CONTROL, TEST = 0, 1
ARM_NAMES = {CONTROL: "control", TEST: "test"}

# The test's start date, the calendar month covering most of the test, and the confidence level.
DEFAULT_CUTOFF = date(2014, 3, 2)
DEFAULT_MONTH = 3
DEFAULT_LEVEL = 0.99
