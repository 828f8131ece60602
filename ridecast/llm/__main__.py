import sys

from ridecast.cli import main
from ridecast.llm.jobs import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
