"""Command line: ``python -m tallyho <job> <input> <output> [options]``.

Jobs: word-count, letter-frequency, find-tokens, max-temperature,
min-temperature, offense-counts, assault-count-near, nearby-assault-kml,
incident-placemarks-kml, placemarks-by-offense-kml, space-token-count,
vocabulary-export, merge-token-counts, malformed-token-lines, word-index,
dedup-weather-readings, line-search (prints matching lines). The loads
parse-weather-readings, parse-incidents and dedup-incident-load also write the
lines they can't read to the folder given by --quarantine.
"""

from __future__ import annotations

import argparse
import sys

from tallyho import jobs
from tallyho.session import build_session

JOBS = {
    "word-count": jobs.word_count_job,
    "letter-frequency": jobs.letter_frequency_job,
    "find-tokens": jobs.find_tokens_job,
    "max-temperature": jobs.max_temperature_job,
    "min-temperature": jobs.min_temperature_job,
    "offense-counts": jobs.offense_counts_job,
    "assault-count-near": jobs.assault_count_near_job,
    "nearby-assault-kml": jobs.nearby_assault_kml_job,
    "incident-placemarks-kml": jobs.incident_placemarks_kml_job,
    "placemarks-by-offense-kml": jobs.placemarks_by_offense_kml_job,
    "space-token-count": jobs.space_token_count_job,
    "vocabulary-export": jobs.vocabulary_export_job,
}
STRICT_JOBS = {"max-temperature", "min-temperature", "offense-counts", "assault-count-near", "nearby-assault-kml", "incident-placemarks-kml"}
TEXT_INPUT_JOBS = set(JOBS)
JOBS |= {
    "merge-token-counts": jobs.merge_token_counts_job,
    "malformed-token-lines": jobs.malformed_token_lines_job,
    "word-index": jobs.word_index_job,
    "dedup-weather-readings": jobs.dedup_weather_readings_job,
}
QUARANTINE_JOBS = {
    "parse-weather-readings": jobs.parse_weather_readings_job,
    "parse-incidents": jobs.parse_incidents_job,
    "dedup-incident-load": jobs.dedup_incident_load_job,
}
JOBS |= QUARANTINE_JOBS


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="tallyho")
    parser.add_argument("job", choices=sorted(JOBS) + ["line-search"])
    parser.add_argument("input")
    parser.add_argument("output", help="output folder, or the needle for line-search")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--strict", action="store_true", help="stop on the first malformed line")
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--needle", default="fun")
    parser.add_argument("--shards", type=int, default=1)
    parser.add_argument("--quarantine", help="folder for the lines that a load can't read")
    args = parser.parse_args(argv)
    if args.job in QUARANTINE_JOBS and not args.quarantine:
        parser.error(f"{args.job} needs --quarantine")
    spark = build_session("tallyho-" + args.job)
    if args.job == "line-search":
        for row in jobs.line_search_job(spark, args.input, args.output, fmt=args.format).toLocalIterator():
            print(row.line)
        return 0
    kwargs = {}
    if args.job in TEXT_INPUT_JOBS:
        kwargs["fmt"] = args.format
    if args.job in STRICT_JOBS:
        kwargs["strict"] = args.strict
    if args.job == "word-count":
        kwargs["single_file"] = args.single_file
    if args.job == "find-tokens":
        kwargs["needle"] = args.needle
    if args.job == "incident-placemarks-kml":
        kwargs["shards"] = args.shards
    if args.job in QUARANTINE_JOBS:
        kwargs["quarantine_path"] = args.quarantine
    result = JOBS[args.job](spark, args.input, args.output, **kwargs)
    if args.job == "merge-token-counts":
        print(f"malformed lines: {result}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
