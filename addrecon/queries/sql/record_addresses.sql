-- The 24 attributes that say where each record is.
-- uses: authority_records
SELECT objectid, housenumberfirstprefix, housenumberfirst, housenumberfirstsuffix,
       housenumbersecondprefix, housenumbersecond, housenumbersecondsuffix, roadname, roadtype,
       roadsuffix, unittype, unitnumberprefix, unitnumber, unitnumbersuffix, leveltype,
       levelnumberprefix, levelnumber, levelnumbersuffix, buildingname, locationdescription,
       secondroadname, secondroadtype, secondroadsuffix, suburbname, postcode
FROM authority_records
