-- The typed features of all address answers, with null for what cannot be read.
-- uses: response_features
WITH sent AS (
    SELECT response_id, feature_no, key, nullif(value ->> '$', '') AS text,
           regexp_extract(text, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS digits
    FROM response_features, json_each(attributes)
    WHERE layer = 'address' AND json_type(attributes) = 'OBJECT'
), typed AS (
    SELECT *, CASE data_type
                   WHEN 'INTEGER' THEN try_cast(digits AS INTEGER)::VARCHAR
                   WHEN 'BIGINT' THEN try_cast(digits AS BIGINT)::VARCHAR
                   ELSE text END AS clean
    FROM sent JOIN information_schema.columns ON table_name = 'authority_address' AND column_name = key
), records AS (
    SELECT response_id, feature_no, map(list(key), list(clean)) AS v, count(clean) < count(text) AS bad
    FROM typed GROUP BY ALL
)
SELECT response_id, feature_no, v['objectid']::BIGINT AS objectid,
       v['createdate']::BIGINT AS createdate, v['authorityid']::BIGINT AS authorityid,
       v['addresstype']::INT AS addresstype, v['ruraladdress']::INT AS ruraladdress,
       v['principaladdresstype']::INT AS principaladdresstype,
       v['addressstringtype']::INT AS addressstringtype,
       v['principaladdresssiteoid']::BIGINT AS principaladdresssiteoid,
       v['officialaddressstringoid']::BIGINT AS officialaddressstringoid,
       v['roadside']::INT AS roadside, v['housenumberfirstprefix'] AS housenumberfirstprefix,
       v['housenumberfirst']::BIGINT AS housenumberfirst,
       v['housenumberfirstsuffix'] AS housenumberfirstsuffix,
       v['housenumbersecondprefix'] AS housenumbersecondprefix,
       v['housenumbersecond']::BIGINT AS housenumbersecond,
       v['housenumbersecondsuffix'] AS housenumbersecondsuffix, v['roadname'] AS roadname,
       v['roadtype'] AS roadtype, v['roadsuffix'] AS roadsuffix, v['unittype'] AS unittype,
       v['unitnumberprefix'] AS unitnumberprefix, v['unitnumber']::BIGINT AS unitnumber,
       v['unitnumbersuffix'] AS unitnumbersuffix, v['leveltype'] AS leveltype,
       v['levelnumberprefix'] AS levelnumberprefix, v['levelnumber'] AS levelnumber,
       v['levelnumbersuffix'] AS levelnumbersuffix, v['addresssitename'] AS addresssitename,
       v['buildingname'] AS buildingname, v['locationdescription'] AS locationdescription,
       v['privatestreetname'] AS privatestreetname, v['privatestreettype'] AS privatestreettype,
       v['privatestreetsuffix'] AS privatestreetsuffix, v['secondroadname'] AS secondroadname,
       v['secondroadtype'] AS secondroadtype, v['secondroadsuffix'] AS secondroadsuffix,
       v['suburbname'] AS suburbname, v['state'] AS state, v['postcode']::INT AS postcode,
       v['council'] AS council, v['deliverypointid']::BIGINT AS deliverypointid,
       v['deliverypointbarcode'] AS deliverypointbarcode,
       v['addressconfidence']::INT AS addressconfidence,
       v['contributororigin']::INT AS contributororigin, v['contributorid'] AS contributorid,
       v['contributoralignment']::INT AS contributoralignment, v['routeoid']::BIGINT AS routeoid,
       v['gnafprimarysiteid']::BIGINT AS gnafprimarysiteid, v['containment']::INT AS containment,
       v['propid']::BIGINT AS propid, v['sppropid']::BIGINT AS sppropid,
       coalesce(sppropid, propid, 0) AS unique_id, bad IS TRUE AS bad
FROM response_features LEFT JOIN records USING (response_id, feature_no)
WHERE layer = 'address'
