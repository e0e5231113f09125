-- The workspaces whose URL is in the default region map.
SELECT workspace_id, region
FROM workspaces
JOIN (VALUES ('https://ws-001.example.test', 'us-west-2'),
             ('https://ws-002.example.test', 'eu-west-1'),
             ('https://ws-003.example.test', 'eu-west-1'),
             ('https://ws-004.example.test', 'ap-south-1')) regions(workspace_url, region)
  USING (workspace_url)
