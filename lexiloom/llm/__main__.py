from lexiloom.cli import main
from lexiloom.jobs import discover_jobs
from lexiloom.llm import jobs

main(jobs=discover_jobs(jobs))
