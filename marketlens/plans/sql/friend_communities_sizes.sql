-- uses: friend_communities
SELECT component_size AS community_size, count(DISTINCT component_id) AS communities, count(*) AS users FROM friend_communities GROUP BY 1
