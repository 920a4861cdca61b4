SELECT 'false_name' AS category, unnest(['BlueStacks', 'WiredSSID', 'INVALID']) AS word
UNION ALL
SELECT 'hotspot', unnest([
    'iPhone', 'Android', 'OPPO', 'Redmi', '@POCO', 'vivo', 'Galaxy', 'HUAWEI', 'realme'])
UNION ALL
SELECT 'home', unnest([
    'NOKIA', 'Linksys', 'Family', 'dlink', 'SINGTEL', 'MyRepublic', 'TP-Link', 'Singtel',
    'ASUS', 'Tplink', 'Askey', '@unifi', '@Maxis', 'Dlink'])
