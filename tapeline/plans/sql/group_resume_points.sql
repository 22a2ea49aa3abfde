-- Latest commit, commit count and highest offset per group and partition.
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset,
       arg_max(committed_at, (committed_at, committed_offset)) AS resumed_at,
       count(*) AS n_commits, max(committed_offset) AS max_offset,
       arg_max(committed_offset, (committed_at, committed_offset)) < max(committed_offset) AS moved_back
FROM group_offsets GROUP BY ALL
